"""Tests for toxicity scoring. All insults, plain and obfuscated, are synthetic test data."""

import random

import pyarrow as pa
import pytest

from moodline.llm.lexicon import Lexicon
from moodline.llm.queries import toxicity_scores
from moodline.llm.toxicity import (
    INSULTS,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    documents,
    read_input_records,
    edge_case_records,
    generate_prose,
    to_sorted_tuples,
    with_conflicting_columns,
)


def lexicon_weight(text: str, lexicon: Lexicon = INSULTS) -> float:
    return lexicon.weigh(pa.array([text]))[0][0]


def labels(spark, label_rows: list[tuple]):
    return spark.createDataFrame(label_rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!!",
        "idiot$$$",
        "(1d10t)",
        "id!ots",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id​iot",
        "$cum",
        "1o5er",
        "b@stard",
    ],
)
def test_detects_obfuscated_terms(text):
    assert lexicon_weight(f"you {text} there") == 1


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("an oxymoron, closer to 10537", 0),
        ("soap scum by the Trash\ncan", 0),
        ("soap scum, you scum", 1),
        ("trash cannot", 0.6),
        ("go   to, HELL moron moron", 4),
    ],
)
def test_lexicon_matches_whole_words_and_skips_exceptions(text, weight):
    assert lexicon_weight(text) == weight


def test_automaton_matches_word_by_word_reference():
    rng = random.Random(0)
    lexicon = Lexicon(
        {"ab": 1, "ab*": 0.5, "b a": 4, "ba*": 2}, exceptions=["a ab", "b a b"]
    )
    for _ in range(200):
        words = ["".join(rng.choices("ab", k=rng.randint(1, 3))) for _ in range(20)]
        padded, expected = ["", *words, "", ""], 0
        for prev_word, word, *next_words in zip(padded, words, padded[2:], padded[3:]):
            if (prev_word, word) != ("a", "ab"):
                expected += (
                    1
                    if word == "ab"
                    else 0.5 * word.startswith("ab") + 2 * word.startswith("ba")
                )
            expected += 4 * (
                word == "b" and next_words[0] == "a" and next_words[1] != "b"
            )
        assert lexicon_weight(" ".join(words), lexicon) == expected


def test_score_depends_on_hit_density_and_edge_cases_score_low(spark):
    toxic_text = "stupid idiot loser"
    docs = documents(
        spark,
        [
            *edge_case_records(),
            (60, toxic_text),
            (61, f"{generate_prose(0, 5000)} {toxic_text}"),
        ],
    )
    scored_rows = to_sorted_tuples(
        score_toxicity(with_conflicting_columns(docs, "score", "density")),
        "doc_id",
        "n_hits",
        "score",
    )
    assert [(doc_id, score >= 0.5) for doc_id, hits, score in scored_rows if hits] == [
        (60, True),
        (61, False),
    ]
    assert len(scored_rows) == docs.count()
    assert all(0 < score < 0.01 for _, hits, score in scored_rows if not hits)


def test_learned_stem_matches_unseen_words(spark):
    records = [
        (
            n,
            generate_prose(n, 150)
            + f" grux{'abcdefghij'[n // 10]} gruxel" * (n % 10 == 0),
        )
        for n in range(100)
    ]
    label_rows = [
        *((n, int(n % 10 == 0)) for n in range(100)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*records, (3, None), (None, "text")]), "toxic", "label"
    )
    model = fit_toxicity_model(docs, labels(spark, label_rows))
    unseen_docs = documents(
        spark,
        [
            (0, generate_prose(200, 150)),
            (1, generate_prose(201, 150) + " gruxzy GRUX0N"),
        ],
    )
    assert [
        score >= 0.5
        for _, score in to_sorted_tuples(
            score_toxicity(unseen_docs, model), "doc_id", "score"
        )
    ] == [False, True]


def test_single_toxic_term_does_not_flag_words_with_same_prefix(spark):
    toxic_records = [
        (n, generate_prose(n, 60) + (" distant" if n == 0 else " disgruxing"))
        for n in range(20)
    ]
    docs = documents(
        spark, [*toxic_records, *((n, generate_prose(n, 60)) for n in range(20, 200))]
    )
    lexicon = fit_toxicity_model(
        docs, labels(spark, [(n, int(n < 20)) for n in range(200)])
    ).lexicon
    assert lexicon_weight("disgruxing", lexicon) > 0.8
    assert lexicon_weight("a distant discovery", lexicon) == 0


def test_fit_ignores_spuriously_correlated_rare_words(spark):
    docs = documents(
        spark,
        [
            (n, generate_prose(n, 100, vocabulary=50_000) + " gruxel" * (n % 10 == 0))
            for n in range(1500)
        ],
    )
    lexicon = fit_toxicity_model(
        docs, labels(spark, [(n, int(n % 10 == 0)) for n in range(1500)])
    ).lexicon
    assert lexicon.weights.keys() - INSULTS.weights.keys() == {"gruxel"}


def test_fit_ignores_benign_words_in_near_duplicate_toxic_texts(spark):
    near_duplicates = [
        (n, f"the quiet harbour idiot number{'x' * n}") for n in range(10)
    ]
    docs = documents(
        spark, [*near_duplicates, *((n, generate_prose(n, 20)) for n in range(10, 100))]
    )
    model = fit_toxicity_model(
        docs, labels(spark, [(n, int(n < 10)) for n in range(100)])
    )
    assert model.lexicon.weights == INSULTS.weights


def test_fit_returns_default_model_for_single_class_or_empty_input(spark):
    assert (
        fit_toxicity_model(documents(spark, [(0, "text")]), labels(spark, [(0, 1)]))
        == ToxicityModel()
    )
    assert (
        fit_toxicity_model(documents(spark, []), labels(spark, [])) == ToxicityModel()
    )
    assert (
        score_toxicity(documents(spark, []), ToxicityModel(Lexicon({}))).collect() == []
    )
    assert lexicon_weight("idiot", Lexicon({})) == 0


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = dict(
        to_sorted_tuples(
            toxicity_scores(spark, data_dir).filter("held_out"), "doc_id", "predicted"
        )
    )
    eval_labels = [
        label
        for label in read_input_records(data_dir, "labels")
        if label["doc_id"] in predictions
    ]
    outcomes = [(label["toxic"], predictions[label["doc_id"]]) for label in eval_labels]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    # Some low-quality documents are still labeled toxic even though none of their toxic words remain.
    high_quality_false_negatives = sum(
        label["quality"]
        for label, outcome in zip(eval_labels, outcomes)
        if outcome == (1, 0)
    )
    assert true_positives >= max(
        19 * high_quality_false_negatives, 19 * false_positives, 9 * false_negatives, 50
    )
