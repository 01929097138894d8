"""Top-k rows and exact percentiles per group, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions import ColumnOrName
from moodline.plans.workspace import materialize

# Values that differ only in their low 20 bits share a bin. For microseconds, a bin spans about one second.
_BIN_BITS = 20


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `rank` column.

    Spark pushes the limit into each map task (for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`,
    1000 by default), so even the largest group shuffles at most `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def max_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's keys and the lexicographic maximum of its `order_by` columns. Nulls sort first.

    Uses an aggregate instead of a window, so each map task shuffles only one candidate per key.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("_best"))
        .select(*keys, "_best.*")
    )


def exact_percentiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles of integer values per group, in columns named like `p50`.

    `value_counts` is a materialized table with a `count` per group and value. A coarse histogram locates the
    bin containing each rank, ceil(n * percentile / 100), and only those bins are sorted. A bin has at most
    2**20 distinct values, which bounds the sort regardless of group size.
    """
    binned = value_counts.withColumn("bin", F.shiftright(value_col, _BIN_BITS))
    histogram = binned.groupBy(*keys, "bin").agg(F.sum("count").alias("in_bin"))
    group_window = Window.partitionBy(*keys)
    target_bins = materialize(
        histogram.withColumns(
            {
                "total": F.sum("in_bin").over(group_window),
                "below": F.sum("in_bin").over(group_window.orderBy("bin"))
                - F.col("in_bin"),
            }
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn("rank_in_bin", F.expr("(total * percent + 99) div 100 - below"))
        .filter(F.col("rank_in_bin").between(1, F.col("in_bin")))
        .select(*keys, "bin", "percent", "rank_in_bin")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "percent").orderBy(value_col)
    )
    return (
        binned.join(target_bins, [*keys, "bin"])
        .withColumn("reached", cumulative_count)
        .filter(F.col("reached") >= F.col("rank_in_bin"))
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("percent") == p, F.col(value_col))).alias(f"p{p}")
                for p in percentiles
            )
        )
    )
