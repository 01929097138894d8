"""Expose the archive to SQL as JSON tables and as a typed Parquet table partitioned by date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.scores import is_finite
from moodline.functions.times import parse_day, parse_time, utc_day
from moodline.schemas import SCORED_SCHEMA
from moodline.session import session_settings
from moodline.sources.catalog import (
    RAW_TABLE,
    SCORED_TABLE,
    WINDOW_TABLE,
    Layout,
    data_folder,
    create_external_table,
)
from moodline.sources.files import FilePath
from moodline.sources.tables import (
    repartition_by_date,
    replace_partitions,
    write_json_lines,
)


def write_archive(
    raw: DataFrame, scored: DataFrame, windows: DataFrame, root: str
) -> None:
    """Write the three JSON tables under `root`, skipping any that an earlier run completed."""
    spark, layout = raw.sparkSession, Layout(root)
    for posts, stage_folder in ((raw, layout.raw), (scored, layout.scored)):
        if not FilePath(spark, data_folder(stage_folder)).is_complete():
            write_json_lines(posts, data_folder(stage_folder))
    if not FilePath(spark, data_folder(layout.aggregated)).is_complete():
        # The catalog's partition column is a date, so rows without a valid date go to the null partition.
        dated = windows.withColumn("date", parse_day("date"))
        repartition_by_date(dated).write.partitionBy("date").json(
            data_folder(layout.aggregated), compression="none"
        )


def summarize_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return row, distinct key, character and score totals to verify the three tables through the catalog."""

    def summarize_table(
        table: str, key_col: str, text_col: str | None, score_col: str | None
    ) -> DataFrame:
        text_length = F.length(text_col) if text_col else F.lit(None).cast("int")
        finite_score = (
            F.when(is_finite(score_col), F.col(score_col))
            if score_col
            else F.lit(None).cast("double")
        )
        return spark.table(f"{database}.{table}").select(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key_col).alias("distinct_keys"),
            F.sum(text_length).alias("text_chars"),
            F.sum(finite_score).alias("score_sum"),
        )

    return (
        summarize_table(RAW_TABLE, "id", "text", None)
        .union(summarize_table(SCORED_TABLE, "id", "text", "sentiment"))
        .union(summarize_table(WINDOW_TABLE, "window_start", None, "avg_sentiment"))
    )


def to_typed_posts(scored: DataFrame) -> DataFrame:
    """Deduplicate scored rows, count occurrences in `copies`, parse timestamps and add the scoring `date`."""
    return (
        scored.groupBy(*SCORED_SCHEMA.names)
        .agg(F.count("*").alias("copies"))
        .select(
            "id",
            parse_time("timestamp").alias("created_at"),
            "text",
            "sentiment",
            parse_time("processed_timestamp").alias("processed_at"),
            "copies",
        )
        .withColumn("date", utc_day("processed_at"))
    )


def partition_by_day(scored: DataFrame, path: str, table: str) -> DataFrame:
    """Rewrite the scored archive as the Parquet table `table`; a rerun overwrites the date partitions it covers.

    Rebalancing splits skewed dates across tasks and coalesces small ones. Files are sorted by scoring time
    so that time range filters can also skip row groups within a partition.
    """
    spark = scored.sparkSession
    posts = (
        to_typed_posts(scored)
        .hint("rebalance", "date")
        .sortWithinPartitions("date", "processed_at")
    )
    # Spark's default Parquet timestamp encoding has no statistics for row group skipping.
    with session_settings(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        replace_partitions(posts, path, ["date"])
    create_external_table(
        spark, table, posts.schema, path, "parquet", partition_by="date"
    )
    return spark.table(table)
