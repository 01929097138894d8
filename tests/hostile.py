"""A small, fully synthetic dataset of edge cases: ties, duplicates, nulls and malformed records."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from moodline.sources.dataset import TABLES
from tests.support import arrow_table

IDS = [
    None,
    "",
    "A",
    "a",
    "a ",
    "7",
    *"bcdefghijklmnop",
    "hot",
    "hot",
    "hot",
    "hot",
    "hot",
    "hot",
    "hot",
]
TEXTS = [
    None,
    "",
    " ",
    "Watching the coin today!",
    "Watching the coin today!",
    "watching the coin today!",
    "great rally #Price #price #café",
    "good start, hash\u00a0rate up #mining#rigs",
    "not bad: network-fee {down} #fees #rigs #mining",
    'flat day "prices" } { #Price #café',
    "awful crash\nWALLET\r\ngone #кошелёк #fees",
    "cafe\u0301 is not café ## #_ #٧ 📉",
    "\uffff sorts before an emoji",
    "📉 sorts after it",
]
SCORES = [
    None,
    0.0,
    -0.0,
    10.0,
    -10.0,
    10.25,
    42.0,
    -3.0,
    -3.0,
    -7.5,
    -0.25,
    1.0,
    1.0,
    4.0,
]
BAD_TIMES = [
    None,
    "",
    "2024",
    "2024-03-10",
    "2024-02-30T10:00:00Z",
    "2024-03-10T24:00:00",
    " 2024-03-10T01:00:00",
]
BAD_PAYLOADS = [
    None,
    b"",
    b"null",
    b"7",
    b"[{}]",
    b'{"id":"a"',
    b'{"id":"\xff"}',
    b'{"id":"a"}{"id":"b"}',
    b"{}",
]
USABLE_ANSWERS = [" 7.5", "-2\nmore", "0", "\u00a04\u3000", ".5", "5.", "1e1", "42"]
ANSWERS = [*USABLE_ANSWERS, "1e999", "nan", "7/10", "", "\n3", None]


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write a dataset as Parquet files. Tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    generator = _RecordGenerator(seed)
    archive_start = datetime(2024, 3, 9, 20)
    stream_start = datetime(2024, 3, 13, 23, 40)
    archive = [generator.post(archive_start, hours=40, step=1200) for _ in range(500)]
    replies = [generator.reply(call_id) for call_id in range(300)]
    return {
        "raw_posts": [
            tuple(post.values())[:3] for post in archive[:300] + archive[:30]
        ],
        "scored_posts": [
            tuple(post.values()) for post in archive[100:] + archive[100:140]
        ],
        "raw_stream": [
            generator.envelope(sequence_number, stream_start)
            for sequence_number in range(300)
        ],
        "scored_stream": [
            generator.envelope(sequence_number, stream_start)
            for sequence_number in range(500)
        ],
        "archive_files": [
            generator.landed_file(file_id, archive_start) for file_id in range(20)
        ],
        "model_replies": replies + replies[:20],
        "post_prompts": [(index, None, text) for index, text in enumerate(TEXTS)],
        "stored_windows": [
            generator.window(start)
            for start in [archive_start, datetime(2024, 2, 26, 20)] * 100
        ],
    }


class _RecordGenerator(random.Random):
    def moment(self, start: datetime, hours: float, step: int) -> datetime:
        """Return a random timestamp at `step`-second granularity, so ties and boundary values are common."""
        return start + timedelta(seconds=self.randrange(0, int(hours * 3600), step))

    def delay(self, *seconds: int) -> timedelta:
        return timedelta(seconds=self.choice(seconds))

    def spelled(self, timestamp: datetime) -> str | None:
        if self.random() < 0.08:
            return self.choice(BAD_TIMES)
        format_variants = [
            f"{timestamp.isoformat()}Z",
            timestamp.isoformat(" "),
            f"{timestamp.isoformat()}.250",
            f"{(timestamp - timedelta(hours=3.5)).isoformat()}-03:30",
        ]
        return self.choice(format_variants)

    def score(self) -> float | None:
        return self.choice(
            [math.nan, math.inf, -math.inf] if self.random() < 0.03 else SCORES
        )

    def post(self, start: datetime, hours: float, step: int) -> dict:
        created_at = self.moment(start, hours, step)
        return {
            "id": (
                self.choice(IDS)
                if self.random() < 0.6
                else f"rare{self.randrange(200)}"
            ),
            "timestamp": self.spelled(created_at),
            "text": self.choice(TEXTS),
            "sentiment": self.score(),
            "processed_timestamp": self.spelled(
                created_at + self.delay(-30, 0, 0, 30, 90)
            ),
        }

    def json_text(self, post: dict, **json_options: object) -> str:
        wrong_types = [
            {"id": 7},
            {"text": 5},
            {"sentiment": "NaN"},
            {"sentiment": "7.5"},
            {"sentiment": True},
        ]
        extra_fields = [{"ID": "x"}, {"client": {"id": 1, "text": "}"}}, {"labels": []}]
        fields = {**post, **self.choice([*wrong_types, *extra_fields, *[{}] * 20])}
        sampled_fields = {
            name: value for name, value in fields.items() if self.random() > 0.02
        }
        return json.dumps(
            sampled_fields, ensure_ascii=self.random() < 0.5, **json_options
        )

    def envelope(self, sequence_number: int, start: datetime) -> tuple:
        scored_at = self.moment(start, hours=1.5, step=30)
        payload = self.json_text(
            self.post(scored_at, hours=0.001, step=30), indent=self.choice([None, 1])
        ).encode()
        arrival_ts = scored_at + self.delay(0, 0, 0, 30, 90, 1800)
        shard_id = self.choice("xy")
        return (
            sequence_number,
            shard_id,
            "key",
            self.choice(BAD_PAYLOADS) if sequence_number % 15 == 0 else payload,
            arrival_ts,
        )

    def landed_file(self, file_id: int, start: datetime) -> tuple:
        json_records = [
            self.json_text(self.post(start, hours=1, step=60)) for _ in range(12)
        ]
        fragments = self.sample(
            [*json_records, '{"id":"cut', "[{}]", "null", "oops", ""], 15
        )
        content = "".join(
            fragment + self.choice(["\n", "\n", "\r\n", "\n \t", "", " "])
            for fragment in fragments
        )
        return (
            file_id,
            self.choice(["raw", "scored"]),
            start,
            {0: None, 1: ""}.get(file_id, content),
        )

    def reply(self, call_id: int) -> tuple:
        requested_at = self.moment(datetime(2024, 3, 10, 4), hours=3, step=600)
        return (
            call_id,
            self.choice(IDS),
            self.choice(["scorer-small", "scorer-base", "scorer-large"]),
            requested_at,
            self.choice([None, requested_at + timedelta(seconds=1.75)]),
            self.choice([None, [], *([answer, "9"] for answer in ANSWERS)]),
            self.choice([None] * 6 + ["timeout"]),
            self.choice([None, (None, 3), (40, 2)]),
        )

    def window(self, earliest_start: datetime) -> tuple:
        start = self.moment(earliest_start, hours=30, step=1200)
        end = start + timedelta(seconds=self.choice([60, 60, 60, 1200, 3600, 0, -60]))
        bounds = [
            self.choice([str(bound)] * 15 + [None, "bad"]) for bound in (start, end)
        ]
        return (
            *bounds,
            self.score(),
            self.choice([str(start.date())] * 10 + [None, "someday", "2023-01-01"]),
        )
