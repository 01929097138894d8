"""Watchdog that monitors the raw and scored streams and reports posts that miss the scoring SLA.

A stream-stream join would keep all duplicates of a resent id in one state partition and match every raw
duplicate with every scored one. Instead, scores are aggregated to two timestamps per id and time bucket,
each post needs one salted lookup, and pending records are written once, partitioned by arrival time. Each
batch reads only the partitions that are due, so a stalled scorer adds no processing cost.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodline.functions.times import MICROS_PER_SECOND, period_number, shift
from moodline.operators.records import decode_records, is_scorable
from moodline.plans.joins import salted_lookup_join
from moodline.plans.workspace import Journal
from moodline.schemas import RAW_SCHEMA, only
from moodline.sources.catalog import data_folder
from moodline.sources.files import FilePath
from moodline.sources.streams import Stream, read_stream_earliest
from moodline.sources.tables import open_table, write_batch
from moodline.streaming.runner import checkpoint_folder, write_nonempty_batches

_OVERDUE_SCHEMA = "sequence_number bigint, shard_id string, id string, arrival_ts timestamp, batch_id bigint"
_PERIOD_SECONDS = 600
# Sentinel cutoff, earlier than any valid timestamp. Used until both streams have delivered a record.
_MIN_CUTOFF = -(2**62)


@dataclass(frozen=True)
class ScoringSla:
    """SLA thresholds in seconds: how `early` or `late` a score may arrive, and when to check a post (`due_after`).

    The difference between `due_after` and `late` is the tolerance for out-of-order arrivals.
    """

    early: int = 30
    late: int = 300
    due_after: int = 600


DEFAULT_SCORING_SLA = ScoringSla()


def start_watchdog(
    spark: SparkSession,
    raw_stream: Stream,
    scored_stream: Stream,
    folder: str,
    sla: ScoringSla = DEFAULT_SCORING_SLA,
    interval: str | None = None,
) -> StreamingQuery:
    """Report, exactly once, each valid raw record that has no scored record with the same id within the SLA.

    The cutoff follows the slower stream, so a lagging scored stream delays reports without causing false positives.
    """
    progress = Journal(spark, f"{folder}/progress")
    pending_store = _PendingRecordStore(FilePath(spark, f"{folder}/waiting"))
    arrival_us = F.unix_micros("arrival_ts")
    is_score = F.col("is_score")
    early_us = sla.early * MICROS_PER_SECOND
    late_us = sla.late * MICROS_PER_SECOND

    def report_overdue(batch_df: DataFrame, batch_id: int) -> None:
        prev_cutoff, cutoff = _advance_cutoffs(batch_df, batch_id, progress, sla)
        valid_df = batch_df.filter(F.col("id").isNotNull())
        pending_store.expire(before=prev_cutoff - early_us)
        pending_df = pending_store.read(
            valid_df, batch_id, prev_cutoff - early_us, cutoff + late_us
        )
        records = valid_df.union(
            pending_df.filter(
                arrival_us >= prev_cutoff - F.when(is_score, early_us).otherwise(0)
            )
        )
        overdue_df = find_unmatched_posts(
            records.filter(~is_score & (arrival_us < cutoff)),
            records.filter(is_score),
            sla,
        )
        write_batch(overdue_df.drop("is_score"), data_folder(folder), batch_id)
        pending_store.add(
            valid_df.filter(
                arrival_us >= cutoff - F.when(is_score, early_us).otherwise(0)
            ),
            batch_id,
        )

    return write_nonempty_batches(
        _read_arrivals(spark, raw_stream, scored_stream),
        report_overdue,
        checkpoint_folder(folder),
        interval,
    )


def find_unmatched_posts(
    posts: DataFrame, scores: DataFrame, sla: ScoringSla = DEFAULT_SCORING_SLA
) -> DataFrame:
    """Return posts that have no score with the same `id` in the SLA window around their `arrival_ts`.

    Buckets are as long as the SLA window, so a window covers the end of one bucket and the start of the next.
    It contains a score if and only if it contains the first bucket's latest score or the second's earliest.
    """
    bucket_seconds = sla.early + sla.late
    arrival_ts = F.col("arrival_ts")
    bucket_offset = F.col("ahead")
    score_bounds = (
        scores.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            "id",
            (period_number(arrival_ts, bucket_seconds) - bucket_offset).alias("bucket"),
        )
        .agg(
            F.max(F.when(bucket_offset == 0, arrival_ts)).alias("last_in_bucket"),
            F.min(F.when(bucket_offset == 1, arrival_ts)).alias("first_in_next"),
        )
    )
    sla_start = shift(arrival_ts, -sla.early)
    sla_end = shift(arrival_ts, sla.late)
    joined_df = salted_lookup_join(
        posts.withColumn("bucket", period_number(sla_start, bucket_seconds)),
        score_bounds,
        ["id", "bucket"],
    )
    has_score = (F.col("last_in_bucket") >= sla_start) | (
        F.col("first_in_next") <= sla_end
    )
    return joined_df.filter(~has_score.eqNullSafe(True)).select(*posts.columns)


def read_overdue_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the overdue posts that `start_watchdog` has written to `folder`."""
    return open_table(spark, data_folder(folder), _OVERDUE_SCHEMA).drop("batch_id")


def _read_arrivals(
    spark: SparkSession, raw_stream: Stream, scored_stream: Stream
) -> DataFrame:
    """Union both streams. Invalid records are kept with a null id because they still indicate stream progress."""
    posts = decode_records(
        read_stream_earliest(spark, raw_stream), only(RAW_SCHEMA, "id", "text")
    )
    posts = posts.withColumns(
        {"id": F.when(is_scorable(), F.col("id")), "is_score": F.lit(False)}
    )
    scores = decode_records(
        read_stream_earliest(spark, scored_stream), only(RAW_SCHEMA, "id")
    )
    columns = ["sequence_number", "shard_id", "id", "arrival_ts", "is_score"]
    return posts.select(*columns).union(
        scores.withColumn("is_score", F.lit(True)).select(*columns)
    )


def _advance_cutoffs(
    batch_df: DataFrame, batch_id: int, progress: Journal, sla: ScoringSla
) -> tuple[int, int]:
    """Record progress and return the previous and new cutoffs (epoch microseconds) before which posts are due.

    The journal stores each stream's latest arrival time. Replays never need entries older than the previous batch.
    """

    def compute_cutoff(latest_arrivals: DataFrame) -> int:
        rows = latest_arrivals.take(2)
        return (
            min(row.tip for row in rows) - sla.due_after * MICROS_PER_SECOND
            if len(rows) == 2
            else _MIN_CUTOFF
        )

    batch_paths = progress.finished()
    prev_ids = sorted(entry_id for entry_id in batch_paths if entry_id < batch_id)
    for entry_id in prev_ids[:-1]:
        progress.release(entry_id)
    arrivals = batch_df.select("is_score", F.unix_micros("arrival_ts").alias("tip"))
    prev_state = batch_df.sparkSession.read.schema(arrivals.schema).parquet(
        *(batch_paths[entry_id] for entry_id in prev_ids[-1:])
    )
    new_state = progress.keep(
        batch_id,
        arrivals.union(prev_state).groupBy("is_score").agg(F.max("tip").alias("tip")),
    )
    return compute_cutoff(prev_state), compute_cutoff(new_state)


class _PendingRecordStore:
    """Stores records needed by later batches, partitioned by arrival period."""

    def __init__(self, folder: FilePath):
        self._folder = folder
        self._inherited = set(self._periods())

    def add(self, records: DataFrame, batch_id: int) -> None:
        pending_df = records.withColumn(
            "period", period_number("arrival_ts", _PERIOD_SECONDS)
        )
        write_batch(
            pending_df.hint("rebalance", "period"),
            str(self._folder),
            batch_id,
            ["period"],
        )

    def read(
        self, template_df: DataFrame, batch_id: int, start_us: int, end_us: int
    ) -> DataFrame:
        """Read earlier batches' records from partitions overlapping `start_us` to `end_us` (epoch microseconds)."""
        period_us = _PERIOD_SECONDS * MICROS_PER_SECOND
        paths = [
            str(path)
            for period, path in self._periods().items()
            if start_us // period_us <= period <= end_us // period_us
        ]
        if not paths:
            return template_df.limit(0)
        reader = template_df.sparkSession.read.schema(
            f"{template_df.schema.toDDL()}, batch_id long"
        )
        stored_df = reader.option("basePath", str(self._folder)).parquet(*paths)
        return stored_df.filter(F.col("batch_id") < batch_id).select(
            *template_df.columns
        )

    def expire(self, before: int) -> None:
        """Delete partitions that end by `before` (epoch microseconds), except those created by an earlier run."""
        for period, path in self._periods().items():
            if (
                period < before // (_PERIOD_SECONDS * MICROS_PER_SECOND)
                and period not in self._inherited
            ):
                path.remove()

    def _periods(self) -> dict[int, FilePath]:
        return {
            int(path.name.removeprefix("period=")): path
            for path in self._folder.children()
        }
