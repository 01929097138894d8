import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodline.llm import frames
from moodline.llm.mixing import MixtureConfig, mix_sources, plan_budgets
from tests.llm.corpus import (
    documents,
    edge_case_records,
    sort_records,
    to_sorted_tuples,
    with_conflicting_columns,
)

LEAVES = [
    ("web", "en", "a", 1000),
    ("web", "en", "b", 10),
    ("web", "de", "a", 100),
    ("books", "en", "c", 5000),
]


def planned_budgets(spark, **config_kwargs) -> list[int]:
    token_counts_df = spark.createDataFrame(
        LEAVES, "domain string, lang string, source string, n_tokens long"
    )
    budgets = {
        row[:3]: row.budget
        for row in plan_budgets(
            token_counts_df, MixtureConfig(**config_kwargs)
        ).collect()
    }
    return [budgets[leaf[:3]] for leaf in LEAVES]


@pytest.mark.parametrize(
    ("recipe", "expected"),
    [
        pytest.param({"tokens": 80}, [10, 10, 20, 40], id="weights flow down"),
        pytest.param(
            {"tokens": 400}, [90, 10, 100, 200], id="a shortage stays among siblings"
        ),
        pytest.param(
            {"tokens": 2000},
            [890, 10, 100, 1000],
            id="then it goes to the other language",
        ),
        pytest.param(
            {"tokens": 4000},
            [1000, 10, 100, 2890],
            id="and only then to the other domain",
        ),
        pytest.param(
            {"share": 9, "max_epochs": 1.5},
            [1500, 15, 150, 7500],
            id="everything is exhausted",
        ),
        pytest.param(
            {"tokens": 99, "weights": {"source": {"a": 0}, "domain": {"web": 5}}},
            [0, 10, 0, 89],
            id="zero",
        ),
    ],
)
def test_allocates_token_budgets(spark, recipe, expected):
    assert planned_budgets(spark, **recipe) == expected


def test_budgets_sum_to_total_with_fractional_shares(spark):
    assert (
        sum(
            planned_budgets(
                spark,
                tokens=31,
                weights={"domain": {"web": 0.7}, "lang": {"de": 1 / 3}},
            )
        )
        == 31
    )


@pytest.mark.parametrize("broadcast_rows", [frames.MAX_BROADCAST_ROWS, 0])
def test_samples_prefix_closest_to_each_leaf_budget(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    sources = rng.choices(["hot", "small", "tiny", None], [200, 8, 1, 3], k=20_000)
    records = [
        (n, "w " * rng.randrange(9), rng.choice(["en", None]), source)
        for n, source in enumerate(sources)
    ]
    docs = documents(spark, records)
    config = MixtureConfig({"hot": "web"}, share=0.3, max_epochs=3.5, seed=7)

    doc_hash = F.xxhash64("doc_id", "text")
    token_count = (F.length("text") / 2).cast("long").alias("n_tokens")
    draws = F.array(
        *(
            F.xxhash64(F.lit(7).cast("long"), F.lit(epoch).cast("long"), doc_hash)
            for epoch in range(4)
        )
    )
    token_counts_df = docs.select(
        *config.path(), "doc_id", token_count, draws.alias("draws")
    )
    remaining_budgets = {
        row[:3]: row.budget for row in plan_budgets(token_counts_df, config).collect()
    }
    candidates = [
        (epoch, draw, row)
        for row in token_counts_df.collect()
        for epoch, draw in enumerate(row.draws)
        if row.n_tokens
    ]
    expected = []
    for epoch, draw, row in sorted(candidates, key=lambda candidate: candidate[:2]):
        if row.n_tokens <= 2 * remaining_budgets[row[:3]]:
            expected.append((row.doc_id, epoch, draw, row.n_tokens))
        remaining_budgets[row[:3]] -= row.n_tokens

    assert to_sorted_tuples(
        mix_sources(docs, config), "doc_id", "epoch", "draw", "n_tokens"
    ) == sort_records(expected)
    assert {epoch for _, epoch, *_ in expected} == {0, 1, 2, 3}
    assert sum(n for *_, n in expected) == pytest.approx(
        0.3 * sum(len(record[1]) / 2 for record in records), abs=32
    )


def test_full_epochs_include_every_row_with_tokens(spark):
    records = edge_case_records()
    docs = with_conflicting_columns(
        documents(spark, records),
        "epoch",
        "draw",
        "domain",
        "n_tokens",
        "leaf",
        "quota",
    )
    mixed_df = mix_sources(docs, MixtureConfig(share=2, max_epochs=2))
    non_blank_ids = [
        doc_id for doc_id, text in records if text and text.strip(" \t\n\x0b\x0c\r")
    ]
    assert Counter(to_sorted_tuples(mixed_df, "doc_id", "epoch")) == Counter(
        (doc_id, epoch) for doc_id in non_blank_ids for epoch in (0, 1)
    )
    assert mixed_df.columns == docs.columns
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), MixtureConfig()).collect() == []


@pytest.mark.parametrize(
    "recipe",
    [{"weights": {"site": {}}}, {"weights": {"lang": {"en": -1}}}, {"tokens": -1}],
)
def test_rejects_invalid_config(recipe):
    with pytest.raises(ValueError):
        MixtureConfig(**recipe)
