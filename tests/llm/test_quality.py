import random
import re
from collections import Counter
from importlib import resources

import duckdb
import pytest

from moodline.llm.quality import (
    BASE_POLICY,
    RULES,
    QualityPolicy,
    ablate_rules,
    apply_policy,
    mask_of,
    with_rule_bits,
    write_ledger,
)
from moodline.llm.queries import quality_ledger
from tests.llm.corpus import (
    documents,
    read_input_records,
    edge_case_records,
    sort_records,
    generate_prose,
    to_sorted_tuples,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    counts = Counter(trigrams := list(zip(words, words[1:], words[2:])))
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def distinct_words(count: int) -> str:
    return " ".join(f"w{number}" for number in range(count))


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab#é \n\t", k=rng.randrange(300))) for _ in range(150)
    ]
    texts += [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        distinct_words(49),
        distinct_words(50),
        "la " * 100_000,
    ]
    texts += [distinct_words(30) + " x" * 30, distinct_words(30) + " x" * 31]
    records = [*edge_case_records(), *enumerate(texts, 100)]
    result_df = apply_policy(
        with_rule_bits(
            with_conflicting_columns(documents(spark, records), "n_words", "kept")
        )
    )
    assert to_sorted_tuples(result_df, *BASE_METRIC_COLUMNS) == sort_records(
        (doc_id, *reference_metrics(text)) for doc_id, text in records
    )


def test_each_rule_flags_only_its_target_defect(spark):
    clean_text = generate_prose(0, 200)
    words = clean_text.split()
    lines = [generate_prose(seed, 12).replace("\n", " ") for seed in range(9)]
    failing_texts = {
        "too_few_words": generate_prose(0, 20),
        "repeated_phrases": " ".join(words * 2),
        "repeated_lines": " ".join(words) + "\nhome" * 9,
        "many_symbols": " ".join(word + "#" for word in words),
        "short_words": " ".join(a + b for a in "abcdefghij" for b in "klmnopqrst"),
        "long_words": " ".join(word * 3 for word in words),
        "few_letters": " ".join(str(number) for number in range(1000, 1100)),
        "shouting": clean_text.upper(),
        "bullet_list": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}... " for line in lines),
    }
    ledger_df = write_ledger(
        documents(spark, list(enumerate([*failing_texts.values(), clean_text])))
    )
    assert list(failing_texts) == list(RULES)
    assert to_sorted_tuples(ledger_df, "doc_id", "failure_bits") == sort_records(
        enumerate([*(mask_of([rule]) for rule in failing_texts), 0])
    )


def test_policies_and_ablations_require_only_failure_bits(spark):
    failures = [
        [],
        [],
        ["shouting"],
        ["shouting", "too_few_words"],
        ["long_words"],
        ["long_words", "bullet_list"],
    ]
    ledger_df = spark.createDataFrame(
        list(enumerate(map(mask_of, failures))), "doc_id long, failure_bits long"
    )

    def get_passing_ids(*policy) -> list[int]:
        return [
            doc_id
            for (doc_id,) in to_sorted_tuples(
                apply_policy(ledger_df, *policy).filter("kept"), "doc_id"
            )
        ]

    assert (
        get_passing_ids(),
        get_passing_ids(BASE_POLICY),
        get_passing_ids(QualityPolicy(3, ("long_words",))),
    ) == ([0, 1, 4], [0, 1, 2, 4, 5], [0, 1, 2])
    ablations = {rule: metrics for rule, *metrics in ablate_rules(ledger_df).collect()}
    assert ablations["shouting"] == [2, 1, 0, 0, mask_of(["too_few_words"])]
    assert ablations["too_few_words"] == [
        1,
        0,
        0,
        mask_of(["shouting"]),
        mask_of(["shouting"]),
    ]
    assert ablations["long_words"] == [2, 1, 1, 0, mask_of(["bullet_list"])]


def test_empty_input_returns_empty_ledger_and_zero_ablation_metrics(spark):
    ledger_df = write_ledger(documents(spark, []))
    assert apply_policy(ledger_df).collect() == []
    assert to_sorted_tuples(ablate_rules(ledger_df)) == sort_records(
        (rule, 0, 0, 0, 0, 0) for rule in RULES
    )


def test_rejects_unknown_rule():
    with pytest.raises(ValueError):
        mask_of(["typo"])


def test_query_matches_sql_reference_and_quality_labels(spark, data_dir):
    result_df = quality_ledger(spark, data_dir)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        reference_sql = (
            resources.files("moodline.llm") / "sql" / "quality_measurements.sql"
        ).read_text()
        assert to_sorted_tuples(result_df, *BASE_METRIC_COLUMNS) == sort_records(
            conn.sql(reference_sql).fetchall()
        )
    predictions = dict(
        to_sorted_tuples(result_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    eval_labels = [
        label
        for label in read_input_records(data_dir, "labels")
        if label["doc_id"] in predictions
    ]
    assert sum(
        predictions[label["doc_id"]] == label["quality"] for label in eval_labels
    ) >= 0.99 * len(eval_labels)
