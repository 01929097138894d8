"""Skew-safe joins that add lookup values and totals to rows without forcing a broadcast."""

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.plans.workspace import materialize
from moodline.session import session_settings, get_shuffle_partitions

# Maximum number of keys salted per join. Covers every key with at least 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100

# Gives the Bloom filter a false positive rate of about 1%.
_FILTER_BITS_PER_KEY = 10


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches every key with at least `1 / MAX_HOT_KEYS` of the rows.

    It may match a few false positives. Detection takes one pass over the key columns and no shuffle.
    """
    key_hash = F.xxhash64(*keys)
    (frequent_hashes,) = (
        rows.select(key_hash.alias("key")).freqItems(["key"], 1 / MAX_HOT_KEYS).first()
    )
    return key_hash.isin(frequent_hashes)


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    is_hot: Column | None = None,
    spread: Column | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with unique keys, salting hot keys. Either side may be large.

    Rows with a hot key are salted by `spread`, and the matching lookup row is replicated for every salt.
    `spread` should vary within a hot key and must be deterministic across task retries. It defaults to the
    input partition ID. Milder skew is left to adaptive query execution. Unless `is_hot` is given, `rows` is
    scanned twice and should be cheap to read.
    """
    if is_hot is None:
        is_hot = build_hot_key_predicate(rows, keys)
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salt_source = F.spark_partition_id() if spread is None else F.hash(spread)
    salted = rows.withColumn(
        "_salt", F.when(is_hot, F.pmod(salt_source, num_salts)).otherwise(0)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


@contextmanager
def prefiltered_by(keys_df: DataFrame) -> Iterator[None]:
    """Configure runtime filtering so `rows.join(keys_df, key)` drops most unmatched rows before the shuffle.

    Spark builds a Bloom filter on the join keys, provided `keys_df` is a materialized table with a comparison
    filter. Its size is capped by `spark.sql.optimizer.runtime.bloomFilter.maxNumBits` (8 MB by default), so
    the false positive rate rises above roughly seven million keys. The join itself still drops those rows.
    """
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    num_keys = max(1, keys_df.count())
    settings = {
        f"{prefix}.applicationSideScanSizeThreshold": "0",
        f"{prefix}.creationSideThreshold": str(sys.maxsize),
        f"{prefix}.expectedNumItems": str(num_keys),
        f"{prefix}.maxNumItems": str(num_keys),
        f"{prefix}.numBits": str(num_keys * _FILTER_BITS_PER_KEY),
    }
    with session_settings(keys_df.sparkSession, settings):
        yield


def with_share(rows: DataFrame, amount_col: str, *keys: str) -> DataFrame:
    """Add each row's `share` of its group's `amount_col` total, avoiding a window's single task per group."""
    materialized = materialize(rows)
    totals = materialized.groupBy(*keys).agg(F.sum(amount_col).alias("_total"))
    share = F.col(amount_col) / F.col("_total")
    return salted_lookup_join(materialized, totals, keys).select(
        *rows.columns, share.alias("share")
    )


def scalar_aggregate(rows: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery that can be used without a join."""
    return rows.agg(agg_expr).scalar()
