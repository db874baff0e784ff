from random import Random

import numpy as np
import pytest

from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import values
from tillhouse.llm.label_model import UNKNOWN, fit_label_model
from tillhouse.llm.lexicons import learn_lexicons
from tillhouse.llm.linear import SparseRows, fit_logistic, sigmoid
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tillhouse.operators.frames import literal_frame

# Toxic vocabulary for the tests: English words, and synthetic words with a shared stem that are in no built-in lexicon.
ENGLISH_TOXIC_WORDS = "idiot moron scum pathetic trash worthless".split()
SYNTHETIC_TOXIC_WORDS = [
    f"grüx{suffix}" for suffix in "a en ol ip ur ast om ek".split()
]


def generate_corpus(toxic_words, num_docs=600):
    """Generate a corpus in which every tenth document is toxic."""
    rng = Random(7)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(num_docs)]
    return [
        " ".join([text, *rng.choices(toxic_words, k=4)]) if n % 10 == 0 else text
        for n, text in enumerate(texts)
    ]


def make_labels_df(spark, *rows):
    return literal_frame(spark, rows, "doc_id long, toxic int")


def collect_flagged_ids(docs, model):
    return values(score_toxicity(docs, model).filter("score >= 0.5"), "doc_id")


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.choice([-1, 1], 20_000, p=[0.7, 0.3])
    accuracies = np.array([0.9, 0.85, 0.85, 0.8, 0.8, 0.6])
    votes = np.where(rng.random((len(y_true), 6)) < accuracies, 1, -1) * y_true[:, None]
    votes *= rng.random(votes.shape) < 0.8
    votes = votes[:, [0, 1, 2, 3, 4, 5, 5, 5]]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), UNKNOWN))
    assert model.accuracies[:6] == pytest.approx(accuracies, abs=0.03)
    assert model.correlations[5, 6] > 0.5 > 0.01 > model.correlations[0, 1]
    is_correct = (model.posterior(votes) > 0.5) == (y_true > 0)
    assert is_correct.mean() > ((votes.sum(axis=1) > 0) == (y_true > 0)).mean() + 0.05


def test_logistic_regression_recovers_weights_from_soft_labels():
    dense = np.random.default_rng(1).normal(size=(500, 3))
    weights = np.array([2.0, -1.0, 0.5])
    matrix = SparseRows(*np.nonzero(dense), dense.ravel(), dense.shape)
    assert fit_logistic(
        matrix, sigmoid(dense @ weights), np.zeros(3), 1e-6
    ) == pytest.approx(weights, abs=1e-3)


def test_builtin_labelling_functions_detect_toxicity_without_labels(spark):
    docs = documents(spark, generate_corpus(ENGLISH_TOXIC_WORDS))
    assert collect_flagged_ids(
        docs, fit_toxicity_model(docs, make_labels_df(spark))
    ) == list(range(0, 600, 10))


@pytest.fixture(scope="module")
def learned(spark):
    """Return documents and a model fitted with half the texts labelled, plus 300 labelled copies of a toxic one."""
    texts = generate_corpus(SYNTHETIC_TOXIC_WORDS)
    docs = with_conflicting_columns(
        documents(spark, [*texts, *texts[:1] * 300, None, ""])
    )
    labels = [(n, int(n % 10 == 0)) for n in range(300)] + [
        (n, 1) for n in range(600, 900)
    ]
    return docs, fit_toxicity_model(
        docs,
        make_labels_df(
            spark, *labels, (0, 0), (301, None), (None, 1), (900, 0), (5000, 1)
        ),
    )


def test_learns_new_toxic_terms_and_flags_unlabelled_documents(learned):
    docs, model = learned
    assert all(
        term.startswith("grüx") for term in model.panel.lexicons["learned_broad"]
    )
    assert model.voter_accuracies()["learned_strict_dense"] > 0.95
    assert collect_flagged_ids(docs, model) == [*range(0, 600, 10), *range(600, 900)]


def make_labelled_df(spark, toxic_texts):
    clean_rows = [(generate_text(Random(seed), 40), 0) for seed in range(1000, 1200)]
    return literal_frame(
        spark,
        [*clean_rows, *[(text, 1) for text in toxic_texts]],
        "text string, toxic int",
    )


def test_unrelated_texts_sharing_a_passage_are_not_deduplicated(spark):
    # Each synthetic toxic term appears in two texts that share at most 20% of their shingles.
    toxic_terms = [f"{letter}x" for letter in "abcdefghijklmnopqrst"]
    texts = [
        f"{generate_text(Random(i), 12)} {generate_text(Random(100 * variant + i), 30)} {term}"
        for i, term in enumerate(toxic_terms)
        for variant in (1, 2)
    ]
    filler_df = spark.range(5000).selectExpr(
        "array_join(sequence(20 * id, 20 * id + 19), ' ') AS text", "0 AS toxic"
    )
    assert set(toxic_terms) <= set(
        learn_lexicons(make_labelled_df(spark, texts).union(filler_df), 5000)[
            "learned_strict"
        ]
    )


def test_redundant_stems_do_not_count_towards_lexicon_limit(spark):
    # Both toxic terms are synthetic.
    texts = [
        f"{generate_text(Random(seed), 20)} {'grüxolast' if seed < 20 else 'qwop'}"
        for seed in range(30)
    ]
    assert learn_lexicons(make_labelled_df(spark, texts), 2)["learned_strict"] == [
        "grüxolast",
        "qwop",
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, learned):
    long_text = generate_text(Random(8), 100_000)
    rows = [
        (None, None),
        (1, ""),
        (2, long_text),
        (2, long_text),
        (3, f"{long_text} {'GRÜXA, “grüxen” ' * 1500}"),
    ]
    docs = with_conflicting_columns(
        literal_frame(spark, rows, "doc_id long, text string")
    )
    filtered_df = drop_toxic(docs, learned[1])
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs.columns,
        [None, 1, 2, 2],
    )
    assert all(
        0 <= score <= 1 for score in values(score_toxicity(docs, learned[1]), "score")
    )
