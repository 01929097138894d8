"""Intermediate results that outlive executors, kept in the folder that `spark.checkpoint.dir` names."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from moodline.session import is_local, session_settings
from moodline.sources.files import SUCCESS_MARKER_OPTIONS, SUCCESS_MARKER, FilePath

_RELEASED = "_RELEASED"

# Shuffle files are not needed once a table is written, so delete them without waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="moodline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession) -> str:
    """Return a new unique path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/moodline/{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating lineage. This is the cheapest way to reuse a small aggregate."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to a new Parquet table, by default under the checkpoint directory, and read it back.

    Downstream steps benefit from column pruning, and Spark bases broadcast decisions on the actual size.
    """
    spark = rows.sparkSession
    path = path or new_run_folder(spark)
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


class Scratch:
    """Context manager for a job's temporary directories. Any that remain are deleted on exit."""

    def __init__(self):
        self._made: list[FilePath] = []
        self._tables: dict[DataFrame, FilePath] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        for folder in self._made:
            folder.remove()

    def folder(self, spark: SparkSession) -> str:
        """Return a new unique path under the checkpoint directory and register it for cleanup."""
        self._made.append(FilePath(spark, new_run_folder(spark)))
        return str(self._made[-1])

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` in a new temporary directory and return the resulting table."""
        table = materialize(rows, self.folder(rows.sparkSession))
        self._tables[table] = self._made[-1]
        return table

    def free(self, table: DataFrame) -> None:
        """Delete a table returned by `keep`."""
        self._tables.pop(table).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Journal:
    """Write-once store for the results of numbered steps, which lets an interrupted job resume.

    Each attempt writes to its own directory, which is complete only if it has Spark's success marker.
    Nothing is renamed or overwritten, which keeps this safe on object stores.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._written: dict[int, str] = {}

    def finished(self) -> dict[int, str]:
        """Return the output path of each completed, unreleased step from this run or an earlier one."""
        return {
            int(path.name.split("-")[0]): str(path)
            for path in FilePath(self._spark, self._folder).children()
            if path.is_complete() and not (path / _RELEASED).exists()
        }

    def keep(self, step: int, rows: DataFrame) -> DataFrame:
        """Return the step's stored result, materializing `rows` only if there is none yet."""
        path = self.write(step, lambda path: materialize(rows, path))
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def write(self, step: int, write_func: Callable[[str], object]) -> str:
        """Return the step's output path. If missing, `write_func` writes the output and a success marker."""
        if path := self.finished().get(step):
            return path
        self._written[step] = f"{self._folder}/{step}-{uuid.uuid4().hex}"
        write_func(self._written[step])
        return self._written[step]

    def release(self, step: int) -> None:
        """Delete a step's output if this instance wrote it; otherwise only mark it as released."""
        if step in self._written:
            step_path = FilePath(self._spark, self._written.pop(step))
            # Delete the success marker first so that partially deleted output is never treated as complete.
            (step_path / SUCCESS_MARKER).remove()
            step_path.remove()
        elif existing_path := self.finished().get(step):
            (FilePath(self._spark, existing_path) / _RELEASED).make_folder()
