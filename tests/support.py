"""Builders for small synthetic inputs, and assertions that handle NaN and floating-point error."""

import io
import json
import math
import statistics
from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodline.schemas import ENVELOPE_SCHEMA, SCORED_SCHEMA
from moodline.session import session_settings
from moodline.sources.streams import Stream

ORIGIN = datetime(2024, 1, 1)
HOUR = 3600
DAY = 24 * HOUR

# Disable partition coalescing and broadcast joins so small inputs are shuffled across many tasks like large ones.
MULTI_TASK_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(seconds: float) -> datetime:
    """Return the naive UTC datetime `seconds` after the start of 2024."""
    return ORIGIN + timedelta(seconds=seconds)


def iso(seconds: float) -> str:
    return at(seconds).isoformat() + "Z"


def arrow_table(values: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in values], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, values: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from the given rows, treating naive datetimes as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(values, schema), schema)


def make_scored_df(spark: SparkSession, posts: Iterable[dict]) -> DataFrame:
    return make_df(
        spark,
        ([post.get(name) for name in SCORED_SCHEMA.names] for post in posts),
        SCORED_SCHEMA,
    )


def scoring(
    seconds: float, sentiment: object, id: str | None = "a", text: str | None = "t"
) -> dict:
    """Build a scored post record processed `seconds` after the start of 2024."""
    return dict(zip(SCORED_SCHEMA.names, (id, iso(0), text, sentiment, iso(seconds))))


def payload(content: dict | str | bytes | None) -> bytes | None:
    text = json.dumps(content) if isinstance(content, dict) else content
    return text.encode() if isinstance(text, str) else text


def make_envelope_df(spark: SparkSession, payloads: Iterable) -> DataFrame:
    """Create one envelope row per payload, with sequence numbers from 0 and arrival times one second apart."""
    return make_df(
        spark,
        ((n, "shard", "key", payload(p), at(n)) for n, p in enumerate(payloads)),
        ENVELOPE_SCHEMA,
    )


class FakeStream:
    """A file-backed test stream that appends one Parquet file per `send` call."""

    def __init__(self, folder: Path, **options: str):
        folder.mkdir()
        self.stream = Stream(str(folder), options=options)
        self._folder, self._sent = folder, 0

    def send(self, *payloads: object, arrival: float = 0) -> None:
        records = [
            (self._sent + n, "shard", "key", payload(p), at(arrival))
            for n, p in enumerate(payloads)
        ]
        temp_file = self._folder / "_unfinished"
        pq.write_table(arrow_table(records, ENVELOPE_SCHEMA), temp_file)
        temp_file.rename(self._folder / f"{self._sent:06}.parquet")
        self._sent += len(payloads)


def delete_last_commit(folder: str) -> None:
    """Simulate a crash between write and commit, so the job replays its last batch on restart."""
    commits_dir = Path(folder, "checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as tuples, preserving row order and converting timestamps to naive UTC datetimes."""
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the rows of a dataset table without Spark."""
    return rows(pq.read_table(f"{data_dir}/{table}.parquet"), *columns)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows for {len(expected)}: {actual[:20]}"
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} is not {expected_row}"


def list_data_files(folder: str | Path) -> list[Path]:
    """Recursively list the part files under a directory."""
    return sorted(Path(folder).rglob("part-*"))


def read_stored_lines(folder: str | Path) -> list[str]:
    """Return the sorted lines of all text part files under a directory."""
    return sorted(
        line
        for file in list_data_files(folder)
        for line in file.read_text().split("\n")[:-1]
    )


def physical_plan(result: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as output:
        result.explain("formatted")
    return output.getvalue()


def collect_shuffle_stats(result: DataFrame) -> list[tuple[set[str], int]]:
    """Execute a DataFrame and return the column names and row count of each shuffle in its plan."""
    with session_settings(result.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        nodes = [result.select("*")._jdf.queryExecution().executedPlan()]
        nodes[0].execute().count()
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return [
        (
            set(node.schema().fieldNames()),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


def expected_stub_score(text: str) -> float:
    """Independently compute the score expected for a text when using the stub model."""
    scores = {
        "great rally": 8.5,
        "good start": 4.0,
        "awful crash": -9.25,
        "flat day": 0.0,
        "not bad": 0.0,
    }
    return next(
        (score for prefix, score in scores.items() if text.startswith(prefix)),
        len(text) % 21 - 10.0,
    )


def parse_utc_time(text: str | None) -> datetime | None:
    """Parse an ISO timestamp as a naive UTC datetime, returning None if it is missing or invalid."""
    try:
        return _normalize_value(datetime.fromisoformat(text))
    except (TypeError, ValueError):
        return None


def expected_hourly_means(data_dir: str) -> dict[datetime, float]:
    """Compute the hourly mean of finite scores in a dataset's scored archive without Spark."""
    scores = defaultdict(list)
    for score, time in read_stored_rows(
        data_dir, "scored_posts", "sentiment", "processed_timestamp"
    ):
        if parse_utc_time(time) and score is not None and math.isfinite(score):
            scores[
                parse_utc_time(time).replace(minute=0, second=0, microsecond=0)
            ].append(score)
    return {hour: statistics.fmean(values) for hour, values in scores.items()}


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{round(value, 6) + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance
        )
    return a == b
