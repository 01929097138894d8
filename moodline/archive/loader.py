"""Incrementally ingest landed files, deduplicating repeated deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType

from moodline.archive.framing import (
    extract_file_fragments,
    get_unparsed_fragments,
    get_recovered_records,
)
from moodline.functions.payloads import JSON_WHITESPACE
from moodline.functions.text import fingerprint
from moodline.plans.joins import salted_lookup_join
from moodline.plans.workspace import cached
from moodline.schemas import ARCHIVE_FILES_SCHEMA, only, schema_of
from moodline.sources.catalog import data_folder, rejected_folder
from moodline.sources.mutable import DeltaTable
from moodline.sources.tables import write_batch
from moodline.streaming.runner import checkpoint_folder, write_nonempty_batches

# One row per file ever seen. Its `status` is "loaded", "duplicate" or "empty".
LEDGER_SCHEMA = schema_of(
    *only(ARCHIVE_FILES_SCHEMA, "file_id", "stream_name", "delivered_at"),
    digest=BinaryType(),
    status=StringType(),
    duplicate_of=LongType(),
    record_count=LongType(),
    leftover_count=LongType(),
    batch_id=LongType(),
)
_FILE_DEDUP_KEYS = ["stream_name", "digest"]


def start_loader(
    files: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Load a stream of landed files as JSON Lines into `data/stream_name=...`, repairing their framing.

    Files are deduplicated by stream and content, within and across batches and runs. Unparsed text goes to
    `rejected/`, and `ledger/` records every file. Replays are idempotent: each batch reads only earlier
    batches' ledger entries and overwrites its own output. Batches are cached, so limit their size by
    reading `files` with `batch_limit_options`.
    """
    ledger = DeltaTable(files.sparkSession, f"{folder}/ledger", LEDGER_SCHEMA)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        prior_entries = ledger.read().filter(F.col("batch_id") < batch_id)
        with cached(
            _assign_file_status(batch, batch_id, prior_entries)
        ) as file_statuses:
            new_files = batch.join(
                file_statuses.filter(F.col("status") == "loaded"),
                "file_id",
                "left_semi",
            )
            with cached(extract_file_fragments(new_files)) as fragments:
                write_batch(
                    get_recovered_records(fragments),
                    data_folder(folder),
                    batch_id,
                    ["stream_name"],
                    "text",
                )
                write_batch(
                    get_unparsed_fragments(fragments), rejected_folder(folder), batch_id
                )
                ledger.append(batch_id, _with_counts(file_statuses, fragments))

    return write_nonempty_batches(
        files, load_batch, checkpoint_folder(folder), interval
    )


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ingestion ledger that `start_loader` maintains in `folder`."""
    return DeltaTable(spark, f"{folder}/ledger", LEDGER_SCHEMA).read()


def _assign_file_status(
    batch: DataFrame, batch_id: int, ledger: DataFrame
) -> DataFrame:
    """Assign each file a `status`. Among duplicates, the first delivery is loaded. Shuffles digests, not content."""
    has_content = F.btrim("content", F.lit(JSON_WHITESPACE)) != ""
    incoming_files = batch.withColumns(
        {
            "digest": F.when(has_content, fingerprint("content")),
            "batch_id": F.lit(batch_id),
        }
    ).drop("content")
    already_loaded = ledger.filter(F.col("status") == "loaded").join(
        incoming_files.select(*_FILE_DEDUP_KEYS).distinct(),
        _FILE_DEDUP_KEYS,
        "left_semi",
    )
    originals = (
        incoming_files.unionByName(already_loaded.select(*incoming_files.columns))
        .groupBy(*_FILE_DEDUP_KEYS)
        .agg(
            F.min_by("file_id", F.struct("batch_id", "delivered_at", "file_id")).alias(
                "original"
            )
        )
    )
    duplicate_of = F.nullif("original", "file_id")
    status = F.when(F.col("digest").isNull(), "empty").when(
        duplicate_of.isNull(), "loaded"
    )
    return (
        salted_lookup_join(incoming_files, originals, _FILE_DEDUP_KEYS)
        .withColumns(
            {"status": status.otherwise("duplicate"), "duplicate_of": duplicate_of}
        )
        .drop("original")
    )


def _with_counts(file_statuses: DataFrame, fragments: DataFrame) -> DataFrame:
    counts = fragments.groupBy("file_id").agg(
        F.count("position").alias("record_count"),
        F.count_if(F.col("position").isNull()).alias("leftover_count"),
    )
    return file_statuses.join(counts, "file_id", "left").fillna(
        0, ["record_count", "leftover_count"]
    )
