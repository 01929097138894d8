"""Small test corpora. All texts, names, numbers and keys in this folder are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "two words",
    "  padded  \r\n\r\nlines \n",
    "nul\0inside\0\0",
    "no break   wide　 \u0085 spaces   ",
    "Ünï çödé, İstanbul ß 漢字かな Привет 👩‍👩‍👧 é",
    "it's we'll 'S 12,345.6 a1b2 -- <|endoftext|> <s>",
]


def generate_prose(
    seed: int,
    num_words: int,
    vocabulary: int = 5000,
    syllables: str = "ka lo mi ne su ta ri vo é",
) -> str:
    """Generate sentences of synthetic words, deterministic for a given `seed`."""
    rng = random.Random(seed)
    syllable_list = syllables.split()

    def build_word(word_id: int) -> str:
        return syllable_list[word_id % len(syllable_list)] + (
            build_word(word_id // len(syllable_list))
            if word_id >= len(syllable_list)
            else ""
        )

    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    return "".join(
        build_word(rng.randrange(vocabulary)) + separator for separator in separators
    ).strip()


def documents(spark, records: list[tuple], num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from tuples of id, text and optional language and source."""
    rows = [dict(zip(SCHEMA.names, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).repartition(
        num_partitions, "doc_id", "text"
    )


def edge_case_records() -> list[tuple]:
    """Return records with unusual and very long texts, duplicate rows, an id collision, and null and extreme ids."""
    duplicate = (50, generate_prose(1, 80))
    id_edge_cases = [
        (None, generate_prose(3, 70)),
        (None, None),
        (-(2**63), generate_prose(4, 70)),
        (2**63 - 1, generate_prose(4, 70)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (40, generate_prose(0, 400_000)),
        duplicate,
        duplicate,
        (50, generate_prose(2, 80)),
        *id_edge_cases,
    ]


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    conflicting_names = [
        "doc",
        "key",
        "node",
        "rank",
        "count",
        "start",
        "_salt",
        "a.b`c",
        *names,
    ]
    return docs.withColumns(
        {name: F.create_map(F.lit("mine"), F.lit(1)) for name in conflicting_names}
    )


def read_input_records(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as sorted tuples, for comparison with `sort_records` output."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sort_records(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_records(records) -> list[tuple]:
    return sorted(records, key=repr)
