import hashlib
import itertools
import random
import re
from pathlib import Path

import pytest

from moodline.llm.anchors import AnchorConfig
from moodline.llm.queries import repeated_passages
from moodline.llm.repeats import remove_matched_repeats, remove_repeats
from moodline.llm.suffix_index import SuffixIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_records,
    sort_records,
    generate_prose,
    to_sorted_tuples,
    with_conflicting_columns,
)


def brute_force_repeats(records: list[tuple], window_size: int = 100) -> list[tuple]:
    """Remove every previously seen byte window, processing records in input order."""
    seen, results = set(), []
    for doc_id, text in records:
        keep_mask = bytearray(b"\1" * len(data := (text or "").encode()))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                keep_mask[start : start + window_size] = bytes(window_size)
            seen.add(data[start : start + window_size])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\0+", keep_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                keep_mask.count(0),
                spans,
                bytes(itertools.compress(data, keep_mask)),
            )
        )
    return results


def generate_repetitive_records(
    seed: int, alphabet: str, count: int = 150
) -> list[tuple]:
    """Generate records that mix random text, periodic patterns and substrings of earlier text."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        text = ""
        for _ in range(rng.randrange(6)):
            source_text = rng.choice([*texts[:3], *texts[-3:], text])
            start, random_text = rng.randrange(len(source_text) + 1), "".join(
                rng.choices(alphabet, k=rng.randint(1, 150))
            )
            text += rng.choice(
                [
                    random_text,
                    random_text[:3] * 50,
                    *(
                        source_text[start : start + size]
                        for size in (99, 100, 101, 300)
                    ),
                ]
            )
        texts.append(text)
    return list(enumerate(rng.sample(texts, count), -20))


@pytest.mark.parametrize(
    ("alphabet", "anchoring", "batches", "crowd"),
    [
        ("abcdefg \0", AnchorConfig(), 4, 4000),
        ("abé漢", AnchorConfig(), 3, 2),
        ("ab", AnchorConfig(17, 9), 1, 9),
    ],
)
def test_repeat_removal_matches_brute_force(spark, alphabet, anchoring, batches, crowd):
    records = generate_repetitive_records(batches, alphabet)
    result_df = remove_repeats(documents(spark, records), anchoring, batches, crowd)
    assert to_sorted_tuples(result_df) == sort_records(
        brute_force_repeats(records, anchoring.window)
    )


def test_handles_edge_case_rows_and_matches_at_document_boundaries(spark):
    passage = "".join(random.Random(0).choices("abcdef", k=100))
    long_text = generate_prose(0, 300_000)
    boundary_records = [
        (20, passage[:50]),
        (21, passage[50:]),
        (22, passage),
        (23, passage[:99]),
        (24, passage),
    ]
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *boundary_records,
        (30, long_text + long_text[-500:]),
        (31, "a" * 50_000),
        (None, passage),
    ]
    actual = to_sorted_tuples(
        remove_repeats(
            with_conflicting_columns(
                documents(spark, [*records, (22, passage)]), "kept"
            ),
            batches=2,
        )
    )
    assert actual == sort_records(
        [*brute_force_repeats(records), (22, 100, 0, [], passage.encode())]
    )


def test_deduplicates_passage_across_texts_with_same_id(spark):
    passage = generate_prose(0, 40)
    result_df = remove_repeats(
        documents(spark, [(1, f"<{passage}"), (1, f"{passage}>")]), batches=1
    )
    assert sorted(row.n_removed for row in result_df.collect()) == [
        0,
        len(passage.encode()),
    ]


def test_index_merges_equal_size_levels_and_resumes_after_interruption(spark, folder):
    records = generate_repetitive_records(9, "abcd")
    index = SuffixIndex(spark, folder, shards=3)
    levels = []
    for batch_number in range(5):
        if batch_number == 4:
            assert len(list(Path(folder).glob("*/*/level=[0-9]"))) == 1
            (next(Path(folder).iterdir()) / "00000005-unfinished").mkdir()
            index = SuffixIndex(spark, folder, shards=3)
        index.add(documents(spark, records[index.batches :: 5]))
        levels.append(index.levels())
    assert levels == [[1], [2], [1, 2], [4], [1, 4]]
    result_df = remove_matched_repeats(
        documents(spark, records), index.matches(), index.anchoring
    )
    assert to_sorted_tuples(result_df) == sort_records(brute_force_repeats(records))
    with pytest.raises(ValueError):
        SuffixIndex(spark, folder, shards=4)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    reference_rows = brute_force_repeats(
        sorted((doc["doc_id"], doc["text"]) for doc in read_input_records(data_dir))
    )
    expected = (
        (*fields, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *fields, spans, retained_bytes in reference_rows
    )
    assert to_sorted_tuples(repeated_passages(spark, data_dir)) == sort_records(
        expected
    )
