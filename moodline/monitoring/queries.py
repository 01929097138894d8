"""Pipeline health reports that run against a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.monitoring import (
    completeness,
    delays,
    lateness,
    models,
    quality,
    transport,
)
from moodline.operators.windows import parse_windows
from moodline.schemas import RAW_SCHEMA, SCORED_SCHEMA
from moodline.sources.dataset import load_table


def reconcile_raw_and_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and scored archives, returning missing, orphaned, modified or duplicated posts."""
    raw = load_table(spark, data_dir, "raw_posts")
    scored = load_table(spark, data_dir, "scored_posts")
    return completeness.reconcile(raw, scored)


def shard_scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load and scoring coverage per shard and hour to identify hot or skipped shards."""
    return completeness.compute_shard_coverage(*_load_stream_tables(spark, data_dir))


def shard_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak per-second throughput and the most frequent key per shard and hour, for sizing both streams."""
    return _union_stream_reports(
        *map(transport.peak_load, _load_stream_tables(spark, data_dir))
    )


def resend_memory_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of resent records caught by deduplication TTLs from ten seconds to one day."""
    return _union_stream_reports(
        *map(transport.resend_coverage, _load_stream_tables(spark, data_dir))
    )


def window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the window table and count the archived scores available to backfill each."""
    windows = parse_windows(load_table(spark, data_dir, "stored_windows"))
    return completeness.find_fillable_gaps(
        windows, load_table(spark, data_dir, "scored_posts")
    )


def scoring_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly latency from post creation to scoring."""
    return delays.compute_hourly_latency(load_table(spark, data_dir, "scored_posts"))


def stage_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly latency by stage: before the raw stream, at the scorer and after scoring."""
    return delays.compute_stage_latency(*_load_stream_tables(spark, data_dir))


def scoring_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts created but not yet scored at each minute."""
    raw = load_table(spark, data_dir, "raw_posts")
    scored = load_table(spark, data_dir, "scored_posts")
    return delays.compute_backlog_by_minute(raw, scored)


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scored records that arrived too late for their one-minute window under a 30-second watermark."""
    return lateness.find_late_records(load_table(spark, data_dir, "scored_stream"))


def late_record_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error in each minute's streaming average caused by dropped late records."""
    return lateness.compute_late_data_impact(
        load_table(spark, data_dir, "scored_stream")
    )


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records dropped and windows affected under each candidate watermark delay."""
    return lateness.compare_watermark_delays(
        load_table(spark, data_dir, "scored_stream")
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed on both streams to detect schema drift."""
    raw, scored = _load_stream_tables(spark, data_dir)
    return _union_stream_reports(
        quality.profile_payload_fields(raw, RAW_SCHEMA),
        quality.profile_payload_fields(scored, SCORED_SCHEMA),
    )


def score_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, non-finite, out-of-range and zero scores per day."""
    return quality.daily_score_quality(load_table(spark, data_dir, "scored_posts"))


def score_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's score histogram and its distance from all prior days to detect model or sentiment drift."""
    return quality.distribution_drift(load_table(spark, data_dir, "scored_posts"))


def sample_posts_for_review(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of up to twenty posts per day and polarity (negative, zero, positive)."""
    return quality.spot_check_sample(
        load_table(spark, data_dir, "scored_posts"), seed=seed
    )


def generation_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when the generation model was down and most posts were the fallback text."""
    return quality.detect_generation_outages(load_table(spark, data_dir, "raw_posts"))


def repeated_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-word prefixes that recur across generated posts."""
    return quality.find_common_prefixes(load_table(spark, data_dir, "raw_posts"))


def model_usage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calls, errors, tokens and peak rate per model and hour, for cost and rate-limit planning."""
    return models.compute_hourly_usage(load_table(spark, data_dir, "model_replies"))


def fallback_score_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much failed calls and unparsable answers bias each model's average toward neutral."""
    return models.compute_fallback_bias(load_table(spark, data_dir, "model_replies"))


def unparsed_answer_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's non-numeric answers by pattern."""
    return models.summarize_unparsable_answers(
        load_table(spark, data_dir, "model_replies")
    )


def model_retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many calls each model needed per post for a usable answer, for tuning the retry limit."""
    return models.summarize_retry_outcomes(load_table(spark, data_dir, "model_replies"))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise agreement between candidate models on the posts that both scored."""
    return models.compute_model_agreement(load_table(spark, data_dir, "model_replies"))


def score_consistency_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the model's score varies for identical texts."""
    return models.compute_consistency_by_text(
        load_table(spark, data_dir, "scored_posts")
    )


def score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rescoring audit trail: every change to a post's score, with the previous score."""
    return models.get_score_revisions(load_table(spark, data_dir, "scored_posts"))


def _load_stream_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "raw_stream"), load_table(
        spark, data_dir, "scored_stream"
    )


def _union_stream_reports(raw_report: DataFrame, scored_report: DataFrame) -> DataFrame:
    """Union the raw and scored stream reports, labeling each row with its `stream_name`."""
    labeled_raw = raw_report.select(F.lit("raw").alias("stream_name"), "*")
    return labeled_raw.union(scored_report.select(F.lit("scored"), "*"))
