"""Scoring through a provider's bulk API: build the requests, then merge the replies once available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from moodline.functions.times import format_processed, parse_time, utc_day
from moodline.models.interface import (
    SCORE_TEMPLATE,
    SCORING_SETTINGS,
    SamplingSettings,
    PromptTemplate,
)
from moodline.operators.inference import build_score_prompt
from moodline.operators.records import is_scorable
from moodline.operators.replies import latest_scores, with_scores
from moodline.plans.joins import build_hot_key_predicate, salted_lookup_join
from moodline.plans.workspace import materialize
from moodline.schemas import SCORED_SCHEMA, schema_of
from moodline.sources.mutable import MutableTable

# Scored table schema for in-place updates. A new score never changes a row's partition.
UPDATABLE_SCHEMA = schema_of(
    *SCORED_SCHEMA, updated=BooleanType(), created_on=DateType()
)


def build_bulk_requests(
    posts: DataFrame,
    template: PromptTemplate = SCORE_TEMPLATE,
    settings: SamplingSettings = SCORING_SETTINGS,
) -> DataFrame:
    """Build one request (id, prompt and sampling parameters) per post that has an id and text."""
    sampling_columns = [
        F.lit(value).alias(name) for name, value in settings.sampling().items()
    ]
    with_prompts = build_score_prompt(posts.filter(is_scorable()), template=template)
    return with_prompts.select("id", "prompt", *sampling_columns)


def write_updatable_table(scored: DataFrame, path: str) -> None:
    """Copy scored posts to a new table that `apply_replies` can update, partitioned by creation date."""
    rows = scored.withColumns(
        {"updated": F.lit(False), "created_on": utc_day(parse_time("timestamp"))}
    )
    rows.hint("rebalance", "created_on").write.partitionBy("created_on").parquet(path)


def apply_replies(replies: DataFrame, model_name: str, path: str) -> DataFrame:
    """Update all rows of each post with the model's latest usable score and return the updated table.

    An id-only scan finds the date partitions with matching posts, and only those are rewritten.
    Applying the same replies is idempotent.
    """
    table = MutableTable(
        replies.sparkSession, path, UPDATABLE_SCHEMA, partition="created_on"
    )
    updates = materialize(_build_score_updates(replies, model_name))
    # Salting by row index spreads a hot id across tasks even if all its rows are in one file.
    row_index = F.col("_metadata.row_index").alias("place")
    ids = table.read().select("id", "created_on", row_index)
    salt_options = {
        "is_hot": build_hot_key_predicate(ids, ["id"]),
        "spread": F.col("place"),
    }
    matched_ids = salted_lookup_join(
        ids, updates.select("id"), ["id"], "left_semi", **salt_options
    )
    affected_partitions = table.read_partitions_of(matched_ids).select("*", row_index)
    merged = salted_lookup_join(
        affected_partitions, updates, ["id"], "left", **salt_options
    ).withColumns(
        {
            "sentiment": F.coalesce("score", "sentiment"),
            "processed_timestamp": F.coalesce("scored_at", "processed_timestamp"),
            "updated": F.col("updated") | F.col("score").isNotNull(),
        }
    )
    table.rewrite(merged.select(*UPDATABLE_SCHEMA.names))
    return table.read()


def _build_score_updates(replies: DataFrame, model_name: str) -> DataFrame:
    calls = with_scores(replies.filter(F.col("model_name") == model_name))
    return latest_scores(calls).select(
        F.col("post_id").alias("id"),
        "score",
        format_processed(F.coalesce("completed_at", "requested_at")).alias("scored_at"),
    )
