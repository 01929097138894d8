import pytest

from moodline.llm import language
from moodline.llm.language import fit_language_model, identify_languages
from moodline.llm.queries import document_languages
from tests.llm.corpus import (
    documents,
    read_input_records,
    edge_case_records,
    sort_records,
    generate_prose,
    to_sorted_tuples,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri vo é",
    "bb": "sch ung ber tz ach ein ü",
    "cc": "жа ни ко ле ст ый",
}


def generate_language_text(lang: str, n_words: int, seed: int = 99) -> str:
    return generate_prose(seed, n_words, syllables=SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (n, generate_language_text(lang, 300, n), lang)
        for lang in SYLLABLES
        for n in range(9)
    ]
    invalid_records = [
        (0, generate_language_text("aa", 300), None),
        (1, None, "aa"),
        (2, "1234 ...", "digits"),
    ]
    return fit_language_model(
        with_conflicting_columns(
            documents(spark, records + invalid_records), "bucket", "language", "n"
        )
    )


def predict_language(spark, model, text: str, **options):
    return identify_languages(documents(spark, [(0, text)]), model, **options).first()


def test_estimates_language_proportions_in_mixed_text(spark, model):
    prediction = predict_language(
        spark,
        model,
        " ".join(
            [
                generate_language_text("aa", 100),
                generate_language_text("cc", 600),
                generate_language_text("bb", 300),
            ]
        ),
    )
    assert (prediction.lang_pred, prediction.languages) == ("cc", ["cc", "bb", "aa"])
    assert [prediction.score, *prediction.proportions] == pytest.approx(
        [0.6, 0.6, 0.3, 0.1], abs=0.01
    )


def test_penalty_suppresses_language_with_few_words(spark, model):
    text = f"{generate_language_text('aa', 3000)} {generate_language_text('bb', 2)}"
    assert predict_language(spark, model, text).languages == ["aa"]
    assert predict_language(spark, model, text, penalty=0.1, min_gain=0).languages == [
        "aa",
        "bb",
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    records = [*edge_case_records(), (60, "12 ٣ ½ … 🙂 ́")]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, records), "score"), model
    )
    predictions = to_sorted_tuples(predictions, "doc_id", "lang_pred", "score")
    expected = ((doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in records)
    assert sort_records(
        (doc_id, lang in SYLLABLES) for doc_id, lang, _ in predictions
    ) == sort_records(expected)
    assert all(
        score == 0 if lang == "und" else 0 < score <= 1
        for _, lang, score in predictions
    )
    assert model.languages == list(SYLLABLES)


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        documents(spark, [(0, "same words", "zz"), (1, "same words", "yy")])
    )
    assert predict_language(spark, tied_model, "same")[-4:] == (
        "yy",
        0.5,
        ["yy"],
        [1.0],
    )


def test_fit_and_predict_handle_empty_input(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert predict_language(spark, empty_model, "some words").lang_pred == "und"
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError):
        fit_language_model(documents(spark, [(0, "text", lang) for lang in SYLLABLES]))


def test_predicts_language_of_held_out_documents(spark, data_dir):
    expected_langs = {
        doc["doc_id"]: doc["lang"] for doc in read_input_records(data_dir)
    }
    predictions = to_sorted_tuples(
        document_languages(spark, data_dir).filter("held_out"), "doc_id", "lang_pred"
    )
    assert len(predictions) > len(expected_langs) / 5
    assert sum(
        expected_langs[doc_id] == lang for doc_id, lang in predictions
    ) >= 0.98 * len(predictions)
