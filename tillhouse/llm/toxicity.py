"""Scores toxicity by weak supervision: labelling functions (voters), a label model, and a classifier on its posteriors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    columns,
    make_list_array,
    lengths_to_run_ids,
    unpack_list_array,
)
from tillhouse.llm.frames import (
    map_text_batches,
    make_text_udf,
    hash_to_uniform,
    unwrap_rows,
    wrap_rows,
)
from tillhouse.llm.label_model import UNKNOWN, LabelModel, fit_label_model
from tillhouse.llm.lexicons import learn_lexicons
from tillhouse.llm.linear import SparseRows, fit_logistic, sigmoid
from tillhouse.llm.voters import SEED_LEXICONS, SEED_PATTERNS, VoterEnsemble
from tillhouse.operators.joins import lookup
from tillhouse.operators.scratch import materialize

_RIDGE = 1.0
# Prior log-odds that a text is toxic.
_BASE_LOG_ODDS = -3.0
# The label model is fitted on distinct vote patterns, whose number is bounded by the voters, not the corpus size.
_MAX_VOTE_PATTERNS = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.panel.features(self.panel.read(texts)).times(self.weights))
        )

    def voter_accuracies(self) -> dict[str, float]:
        """Return the label model's estimate of each voter's accuracy when it does not abstain."""
        return dict(zip(self.panel.names(), self.label_model.accuracies.tolist()))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = SEED_LEXICONS,
    patterns: Mapping[str, str] = SEED_PATTERNS,
    max_terms: int = 5_000,
    sample_rows: int = 50_000,
) -> ToxicityModel:
    """Fit a model on the ``text`` of all documents and on ``labels`` (``doc_id``, ``toxic``), which may be few or none.

    1. Lexicons of at most ``max_terms`` terms are learned from all labelled texts and added to the given ones.
    2. The voters are applied to every document, and the label model is fitted to the counts of all vote patterns.
    3. A logistic regression is fitted to the posterior labels of about ``sample_rows`` documents, sampled by hash.

    Null labels and labels with no matching document are ignored. Conflicting labels for an id resolve to toxic.
    """
    labels_by_doc = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = materialize(
        labels_by_doc.agg(
            (F.max(F.col("toxic").cast("int")) > 0).cast("int").alias("toxic")
        )
    )
    texts = docs.select("doc_id", "text")

    learned_lexicons = learn_lexicons(
        lookup(texts, doc_labels, ["doc_id"], "inner").select("text", "toxic"),
        max_terms,
    )
    ensemble = VoterEnsemble({**lexicons, **learned_lexicons}, patterns)
    label_model = _fit_label_model(texts, doc_labels, ensemble)
    sample = _with_labels(
        texts.filter(hash_to_uniform("doc_id", "text") * docs.count() <= sample_rows),
        doc_labels,
    )
    return ToxicityModel(
        ensemble,
        label_model,
        _fit_classifier(sample, ensemble, label_model, 2 * sample_rows),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, computed only from the full ``text`` and without a shuffle.

    A null or empty text gets the same score as any text that matches no voter. Rows are scored independently,
    including duplicates. An input column named ``score`` is replaced.
    """
    return unwrap_rows(_with_score(docs, model), "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    return unwrap_rows(_with_score(docs, model).filter(F.col("score") < threshold))


def _with_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.score(texts), "double"
    )
    return wrap_rows(docs, score=score_udf("text"))


def _with_labels(df: DataFrame, doc_labels: DataFrame) -> DataFrame:
    return lookup(df, doc_labels, ["doc_id"]).drop("doc_id").fillna(UNKNOWN, "toxic")


def _fit_label_model(
    texts: DataFrame, doc_labels: DataFrame, ensemble: VoterEnsemble
) -> LabelModel:
    """Fit the label model, joining the labels to the votes rather than the texts to avoid shuffling the texts."""
    num_voters = len(ensemble.names())

    def compute_votes(batch: pa.RecordBatch) -> pa.RecordBatch:
        votes = ensemble.votes(ensemble.read(batch["text"]))
        vote_lists = make_list_array(np.full(len(votes), num_voters), votes.ravel())
        return pa.record_batch({"doc_id": batch["doc_id"], "votes": vote_lists})

    votes = map_text_batches(
        texts.withColumn("doc_id", F.col("doc_id").cast("long")),
        compute_votes,
        "doc_id long, votes array<byte>",
    )
    pattern_counts = (
        _with_labels(materialize(votes), doc_labels).groupBy("votes", "toxic").count()
    )
    patterns = (
        pattern_counts.orderBy("votes", "toxic").limit(_MAX_VOTE_PATTERNS + 1).toArrow()
    )
    if len(patterns) > _MAX_VOTE_PATTERNS:
        raise ValueError(
            "the voters disagree in too many ways; merge some lexicons or patterns"
        )
    return fit_label_model(
        unpack_list_array(patterns["votes"])[1].reshape(-1, num_voters),
        *columns(patterns, "count", "toxic"),
    )


def _fit_classifier(
    sample: DataFrame, ensemble: VoterEnsemble, label_model: LabelModel, max_rows: int
) -> np.ndarray:
    def featurize(batch: pa.RecordBatch) -> pa.RecordBatch:
        hits = ensemble.read(batch["text"])
        labels = batch["toxic"].to_numpy()
        batch_matrix = ensemble.features(hits)
        order = np.argsort(batch_matrix.rows, kind="stable")
        lengths = np.bincount(batch_matrix.rows, minlength=len(batch))
        return pa.record_batch(
            {
                "draw": batch["draw"],
                "posterior": np.where(
                    labels == UNKNOWN,
                    label_model.posterior(ensemble.votes(hits)),
                    labels,
                ),
                "features": make_list_array(
                    lengths, batch_matrix.features[order].astype(np.int32)
                ),
                "values": make_list_array(
                    lengths, batch_matrix.values[order].astype(np.float32)
                ),
            }
        )

    # Duplicate rows share a hash and are sampled together, so the limit is needed to bound the sample size.
    schema = "draw long, posterior double, features array<int>, values array<float>"
    featurized = map_text_batches(
        sample.withColumn("draw", F.xxhash64("text", "toxic")), featurize, schema
    )
    examples = featurized.distinct().orderBy("draw").limit(max_rows).toArrow()
    (lengths, features), (_, values) = unpack_list_array(
        examples["features"]
    ), unpack_list_array(examples["values"])
    matrix = SparseRows(
        lengths_to_run_ids(lengths),
        features,
        values,
        (len(examples), ensemble.feature_count()),
    )
    initial_weights = np.append(_BASE_LOG_ODDS, np.zeros(ensemble.feature_count() - 1))
    return fit_logistic(
        matrix, examples["posterior"].to_numpy(), initial_weights, _RIDGE
    )
