"""Helpers for adding computed columns to document DataFrames with arbitrary schemas."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from moodline.functions import ColumnOrName, as_column
from moodline.llm.arrays import text_slices
from moodline.plans.columns import with_once
from moodline.plans.joins import salted_lookup_join

# Words are delimited by ASCII whitespace, the only whitespace that Java regexes recognise by default.
WORD_REGEX = r"\S+"

# Broadcast threshold for tables with a few numeric columns. This many rows take a few megabytes.
MAX_BROADCAST_ROWS = 250_000


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Normalise text for all operators, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def unique_column_name() -> str:
    """Generate a column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a higher-order function."""
    return F.transform(F.array(value), body)[0]


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, overwriting any with the same names."""
    with_struct = with_once(docs, temp_col := unique_column_name(), struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_computed_columns(
    docs: DataFrame,
    source: Column,
    compute_fn: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    slice_fn: Callable[[pa.Array], Iterator[slice]] = text_slices,
) -> DataFrame:
    """Apply `compute_fn` to bounded-size slices of `source` and add the results as columns.

    `compute_fn` must return one array per column in `schema_ddl`. Only `source` is serialised to Python, so
    the other columns may have any name and type.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_fn(batch):
                results = zip(compute_fn(batch[batch_slice]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(r, f.type) for r, f in results], fields=fields
                )

    return with_struct_fields(docs, compute_batches(source))


class _PickleByValue:
    """Serialises a value with cloudpickle.

    Broadcasts use plain pickle, which would require executors to import this package.
    """

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model) -> Broadcast:
    """Broadcast a bounded-size model. Each worker reuses the model and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def with_lookup_row(
    docs: DataFrame, name: str, key: Column, table: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up `key` in `table` and add the matching row as the struct column `name`.

    `table` must be a materialised numeric table whose first column is a unique join key. If its row count is
    small enough, it is broadcast to avoid shuffling the texts. Otherwise, a shuffle join is used and hot keys
    are salted.
    """
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    lookup = table.select(table[0].alias("key"), F.struct("*").alias(name))
    if table.count() <= MAX_BROADCAST_ROWS:
        return keyed_docs.join(F.broadcast(lookup), "key", how).select("doc.*", name)
    return salted_lookup_join(keyed_docs, lookup, ["key"], how).select("doc.*", name)


def compute_id_bounds(docs: DataFrame, doc_id: Column, n_ranges: int) -> list[int]:
    """Return the inclusive upper bounds of at most `n_ranges` ID ranges with roughly equal row counts.

    The bounds are in ascending order, and the last one is the maximum ID.
    """
    quantiles = F.from_json(
        F.lit(str([(i + 1) / n_ranges for i in range(n_ranges)])), "array<double>"
    )
    bounds, max_id = docs.agg(
        F.percentile_approx(doc_id, quantiles, max(1000, 10 * n_ranges)), F.max(doc_id)
    ).first()
    return sorted({*bounds[:-1], max_id}) if bounds else []
