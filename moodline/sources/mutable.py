"""Mutable tables, updated by overwriting partitions in place or by appending deltas."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodline.plans.workspace import Journal, materialize
from moodline.sources.files import FilePath
from moodline.sources.tables import open_table, require_no_sink_log, replace_partitions

# The journal holds at most one step: the rewrite in progress.
_PENDING = 0


class MutableTable:
    """A single-writer partitioned table with crash-safe partition overwrites.

    Spark overwrites a partition by deleting its directory and moving a new one into place, so a crash between
    those steps would lose data. The new data is therefore written to a write-ahead journal first, and the
    writer's next `read` completes any interrupted overwrite. Other readers should use `snapshot`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: str,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition = partition
        self._file_format = file_format
        self._journal = Journal(spark, f"{path}/_journal")

    def read(self) -> DataFrame:
        """Complete any pending rewrite and return all rows. The result is empty before the first write."""
        self.complete_rewrite()
        return self._stored()

    def snapshot(self) -> DataFrame:
        """Return all rows without writing, reading the partitions of any pending rewrite from the journal."""
        stored_df = self._stored()
        if (pending_df := self._pending()) is None:
            return stored_df
        return stored_df.filter(
            ~self._in_partitions_of(pending_df).eqNullSafe(True)
        ).unionByName(pending_df)

    def read_partitions_of(self, updates_df: DataFrame) -> DataFrame:
        """Read the partitions affected by `updates_df`. All other partitions are pruned from the scan."""
        return self.read().filter(self._in_partitions_of(updates_df))

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which may be derived from this table.

        Rebalancing splits a large partition across tasks and writes a small one as a single file.
        """
        require_no_sink_log(self._spark, self._path)
        self.complete_rewrite()
        self._journal.keep(_PENDING, df.hint("rebalance", self._partition))
        self.complete_rewrite()

    def upsert(self, updates_df: DataFrame, key: str) -> None:
        """Insert or replace rows by a unique `key`, which must never move to another partition."""
        unchanged_df = self.read_partitions_of(updates_df).join(
            updates_df.select(key), key, "left_anti"
        )
        self.rewrite(unchanged_df.unionByName(updates_df))

    def complete_rewrite(self) -> None:
        """Apply any journaled partition overwrite. This operation is idempotent."""
        if (pending_df := self._pending()) is not None:
            replace_partitions(
                pending_df, self._path, [self._partition], self._file_format
            )
            self._journal.release(_PENDING)

    def _stored(self) -> DataFrame:
        """Read the stored rows. Empty tables are special-cased, as some formats can't infer their partition column."""
        if not FilePath(self._spark, self._path).children():
            return self._spark.read.schema(self._schema).parquet()
        return open_table(self._spark, self._path, self._schema, self._file_format)

    def _pending(self) -> DataFrame | None:
        path = self._journal.finished().get(_PENDING)
        return self._spark.read.schema(self._schema).parquet(path) if path else None

    def _in_partitions_of(self, updates_df: DataFrame) -> Column:
        """Build a partition filter. Collects one value per partition, no more than Spark lists to plan a scan."""
        values = [
            value
            for (value,) in updates_df.select(self._partition).distinct().collect()
        ]
        predicate = F.col(self._partition).isin(
            [value for value in values if value is not None]
        )
        return (
            predicate | F.col(self._partition).isNull() if None in values else predicate
        )


class _Delta(NamedTuple):
    """A delta directory covering steps `first` to `last`, where `appends` counts the steps that added rows."""

    first: int
    last: int
    appends: int
    path: str


class DeltaTable:
    """A single-writer Parquet table that stores one delta per numbered step, so write cost scales with the delta.

    `resolve` reduces the rows of any set of deltas to the current rows, and is applied on read and during
    compaction. Compaction is size-tiered: every `fan_in` deltas of the same size are merged into one, so read
    and write amplification grow logarithmically with the number of steps. A delta is visible from when its
    write completes until a completed delta supersedes it. Files are never renamed or overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        resolve: Callable[[DataFrame], DataFrame] = lambda df: df,
        fan_in: int = 8,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._resolve = resolve
        self._fan_in = fan_in
        self._written: set[str] = set()

    def read(self) -> DataFrame:
        """Return the resolved rows. The result is empty before the first write."""
        return self._resolved(self._deltas())

    def append(self, step: int, df: DataFrame) -> None:
        """Append the rows for a step. Step numbers must increase; replayed steps are ignored."""
        if (deltas := self._deltas()) and step <= deltas[-1].last:
            return
        self._write(self._resolve(df), step, step, 1)
        while (
            len(latest := self._deltas()[-self._fan_in :]) == self._fan_in
            and latest[0].appends <= latest[-1].appends
        ):
            self._write(
                self._resolved(latest),
                latest[0].first,
                step,
                sum(delta.appends for delta in latest),
            )
            # Deltas from earlier runs are not deleted; the compacted delta supersedes them.
            for path in self._written & {delta.path for delta in latest}:
                FilePath(self._spark, path).remove()
                self._written.remove(path)

    def _write(self, df: DataFrame, first: int, last: int, num_appends: int) -> None:
        self._written.add(
            path := f"{self._path}/steps_{first}_{last}_{num_appends}_{uuid.uuid4().hex}"
        )
        materialize(df.select(*self._schema.names).hint("rebalance"), path)

    def _resolved(self, deltas: list[_Delta]) -> DataFrame:
        stored_df = self._spark.read.schema(self._schema).parquet(
            *(delta.path for delta in deltas)
        )
        return self._resolve(stored_df).select(*self._schema.names)

    def _deltas(self) -> list[_Delta]:
        """List the completed deltas that have not been superseded, oldest first."""
        completed_dirs = (
            child
            for child in FilePath(self._spark, self._path).children()
            if child.is_complete()
        )
        deltas = [
            _Delta(*map(int, child.name.split("_")[1:4]), str(child))
            for child in completed_dirs
        ]
        active_deltas: list[_Delta] = []
        for delta in sorted(deltas, key=lambda delta: (delta.first, -delta.last)):
            if not active_deltas or delta.first > active_deltas[-1].last:
                active_deltas.append(delta)
        return active_deltas
