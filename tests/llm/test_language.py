import math
from collections import Counter
from random import Random

import pytest

from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import values
from tillhouse.llm.language import NGrams, fit_language_model, identify_languages
from tillhouse.operators.frames import literal_frame

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka ki ta ti na".split(),
    "bb": "ak ik at it an".split(),
    "cc": "да ни ко 語 文".split(),
}


def make_labelled_df(spark, *rows):
    return literal_frame(spark, rows, "lang string, text string")


def collect_predictions(spark, model, texts):
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, texts)), model
    )
    return [row[1:] for row in values(predictions_df, "doc_id", "lang_pred", "score")]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(5)
    rows = [
        (language, generate_text(rng, 60, syllables))
        for language, syllables in SYLLABLES.items()
        for _ in range(10)
    ]
    return fit_language_model(
        make_labelled_df(spark, *rows, (None, "zzz"), ("dd", None), ("aa", ""))
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rng, languages = Random(6), list(SYLLABLES) * 20
    texts = [
        generate_text(rng, 6, SYLLABLES[language]).upper() for language in languages
    ]
    assert model.languages == tuple(SYLLABLES)
    assert [
        language for language, _ in collect_predictions(spark, model, texts)
    ] == languages


def test_scores_match_reference_naive_bayes(spark):
    def extract_ngrams(text):
        return [
            f" {text} "[start : start + n]
            for n in (1, 2)
            for start in range(len(text) + 3 - n)
        ]

    rows = [("x", "ab ba"), ("x", "aab"), ("y", "bc cb")]
    counts = {
        language: Counter(
            g for label, text in rows if label == language for g in extract_ngrams(text)
        )
        for language in "xy"
    }
    vocabulary = counts["x"] + counts["y"]
    raw_scores = {
        language: prior
        * math.prod(
            (ngram_counts[g] + 1) / (ngram_counts.total() + len(vocabulary))
            for g in extract_ngrams("abc z")
            if g in vocabulary
        )
        for (language, ngram_counts), prior in zip(counts.items(), (2, 1))
    }
    fitted_model = fit_language_model(
        make_labelled_df(spark, *rows), NGrams(longest=2), smoothing=1
    )
    expected_language = max(raw_scores, key=raw_scores.get)
    expected_score = pytest.approx(
        raw_scores[expected_language] / sum(raw_scores.values()), rel=1e-5
    )
    assert collect_predictions(spark, fitted_model, ["ABC, 12 z!"]) == [
        (expected_language, expected_score)
    ]


def test_long_texts_are_not_truncated_and_texts_without_letters_are_undetermined(
    spark, model
):
    long_text = "kata " * 50_000 + "akat " * 150_000
    assert (
        collect_predictions(spark, model, [None, "", "12 ?! 😀", long_text, long_text])
        == [("und", 0)] * 3 + [("bb", 1)] * 2
    )
    assert collect_predictions(spark, model, []) == []


def test_handles_ties_and_empty_training_data(spark):
    assert collect_predictions(
        spark,
        fit_language_model(make_labelled_df(spark, ("y", "a"), ("x", "a"))),
        ["a"],
    ) == [("x", 0.5)]
    assert collect_predictions(
        spark, fit_language_model(make_labelled_df(spark)), ["a"]
    ) == [("und", 0)]
