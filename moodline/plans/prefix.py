"""Cumulative and rolling aggregates that avoid shuffling the whole table into a single partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions import ColumnOrName, as_column
from moodline.functions.times import DAY, period_number, shift
from moodline.plans.workspace import materialize

# An aggregate function that can merge its own partial results: `F.sum`, `F.min` or `F.max`.
Aggregate = Callable[[str], Column]


def explode_trailing_steps(
    series: DataFrame, time: str, step_seconds: int, num_steps: int
) -> DataFrame:
    """Emit each row at its own `time` and at the next `num_steps` periods, with the lag in steps as `age`.

    Grouping the result by `time` gives rolling aggregates, including for periods with no input row.
    This avoids a window frame, which would sort the whole series in a single task.
    """
    exploded = series.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(num_steps)))
    )
    return exploded.withColumn(time, shift(time, F.col("age") * step_seconds))


def own(value: ColumnOrName) -> Column:
    """Aggregate `explode_trailing_steps` output to the current period's value, or null if it has none."""
    return F.max(F.when(F.col("age") == 0, as_column(value)))


def with_series_prefix_aggregate(
    series: DataFrame,
    output_col: str,
    agg_func: Aggregate,
    value: ColumnOrName,
    time: str,
) -> DataFrame:
    """Add the aggregate of `value` over all preceding rows of a series with one row per `time`.

    The first row gets null. Each UTC day is scanned in a single task, so the series must be pre-aggregated
    to a grain, such as minutes, that bounds the rows per day. It is read twice, so materialize it first.
    """
    blocks = series.withColumn("_block", period_number(time, DAY))
    return _scan_blocks(blocks, output_col, agg_func, value, [time])


def with_prefix_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Aggregate,
    value: ColumnOrName,
    order_by: Sequence[str],
) -> DataFrame:
    """Add the aggregate of `value` over all preceding rows, ordered by the unique key `order_by`.

    Range partitioning on the full key keeps blocks balanced even when its first column is skewed. Spark
    resamples the range boundaries on every execution, so the blocks are materialized to keep them stable.
    """
    blocks = materialize(
        df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())
    )
    return _scan_blocks(blocks, output_col, agg_func, value, order_by)


def _scan_blocks(
    blocks: DataFrame,
    output_col: str,
    agg_func: Aggregate,
    value: ColumnOrName,
    order_by: Sequence[str],
) -> DataFrame:
    """Run a prefix scan within each block, seeded with a carry row that aggregates all preceding blocks.

    The only unpartitioned window processes one row per block.
    """
    data_rows = blocks.withColumns({"_value": as_column(value), "_is_row": F.lit(True)})
    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_rows = (
        data_rows.groupBy("_block")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {
                "_value": agg_func("_value").over(preceding_blocks),
                "_is_row": F.lit(False),
            }
        )
    )
    preceding_rows = (
        Window.partitionBy("_block")
        .orderBy("_is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        data_rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_value").over(preceding_rows))
        .filter("_is_row")
        .drop("_block", "_value", "_is_row")
    )
