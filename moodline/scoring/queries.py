"""Entry points that run the batch scoring jobs on a dataset using the stand-in models.

They write to a new directory under `spark.checkpoint.dir` and never modify the dataset.
"""

from pyspark.sql import DataFrame, SparkSession

from moodline.functions.times import parse_time
from moodline.models.standin import FlakyScorer, StandInScorer
from moodline.operators.records import decode_records, is_scorable
from moodline.operators.replies import classify_replies
from moodline.plans.workspace import new_run_folder
from moodline.schemas import RAW_SCHEMA, only
from moodline.scoring import bulk, rescoring, savings
from moodline.sources.dataset import load_table, table_path
from moodline.sources.tables import write_json_lines


def build_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one bulk scoring request per archived post as JSON Lines and return the written requests."""
    path = new_run_folder(spark)
    requests = bulk.build_bulk_requests(load_table(spark, data_dir, "raw_posts"))
    write_json_lines(requests, path)
    return spark.read.schema(requests.schema).json(path)


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the score of each logged call, using 0.0 for failed calls and non-numeric replies."""
    return classify_replies(load_table(spark, data_dir, "model_replies"))


def apply_model_replies(
    spark: SparkSession, data_dir: str, model_name: str = "scorer-large"
) -> DataFrame:
    """Merge one model's bulk replies into a copy of the scored table and return the copy."""
    path = new_run_folder(spark)
    bulk.write_updatable_table(load_table(spark, data_dir, "scored_posts"), path)
    updated = bulk.apply_replies(
        load_table(spark, data_dir, "model_replies"), model_name, path
    )
    return updated.drop("created_on")


def rescore_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the entire scored archive, returning both the previous and the new scores."""
    return rescoring.rescore(
        spark,
        table_path(data_dir, "scored_posts"),
        StandInScorer(),
        new_run_folder(spark),
    )


def score_missed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill unscored archived posts into a copy of the scored table and return the new rows."""
    path = new_run_folder(spark)
    load_table(spark, data_dir, "scored_posts").write.parquet(path)
    backfilled = rescoring.backfill_unscored_posts(
        load_table(spark, data_dir, "raw_posts"), StandInScorer(), path
    )
    return backfilled.select(
        "id", parse_time("timestamp").alias("created_at"), "text", "sentiment"
    )


def retry_suspect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry texts with a null, zero or invalid score up to three times each and return the results."""
    texts = rescoring.find_suspect_texts(load_table(spark, data_dir, "scored_posts"))
    return rescoring.retry_scores(texts, FlakyScorer(), new_run_folder(spark))


def score_with_text_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid raw record, reusing the archived score for the same text where available."""
    records = decode_records(
        load_table(spark, data_dir, "raw_stream"), only(RAW_SCHEMA, "id", "text")
    )
    posts = records.filter(is_scorable()).select("sequence_number", "id", "text")
    scored = savings.score_with_cache(
        posts, load_table(spark, data_dir, "scored_posts"), StandInScorer()
    )
    return scored.drop("text")


def sampled_sentiment_estimate(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate each day's average sentiment from a random sample of up to 200 posts."""
    raw = load_table(spark, data_dir, "raw_posts")
    return savings.estimate_daily_sentiment(raw, StandInScorer(), seed=seed)
