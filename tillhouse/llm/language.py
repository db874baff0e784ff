"""Identifies languages with multinomial naive Bayes over hashed character n-grams."""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import columns, lengths_to_offsets
from tillhouse.llm.frames import (
    prepare_workers,
    make_text_udf,
    unwrap_rows,
    valid_text,
    wrap_rows,
)
from tillhouse.llm.words import text_slices

UNDETERMINED = "und"

# The model has one cell per language and bucket. This limit caps its size at 64 MiB.
MAX_MODEL_CELLS = 1 << 24
# Each character expands to several numbers, so keep batches small enough to fit in the CPU cache.
_BATCH_BYTES = 1 << 18
_SPACE, _END = ord(" "), 0


@dataclass(frozen=True)
class NGrams:
    """Feature extractor that hashes n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets.

    Texts are lowercased, and each run of non-letters is collapsed to a single space.
    """

    longest: int = 4
    bits: int = 18

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def of(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each position's bucket per n-gram length. N-grams that overrun their text get ``self.buckets``."""
        padded = np.append(code_points, np.full(self.longest, _END, np.uint32))
        hashes = np.ones(len(code_points), np.uint32)
        is_past_end = np.zeros(len(code_points), bool)
        for offset in range(self.longest):
            shifted = padded[offset : offset + len(code_points)]
            is_past_end |= shifted == _END
            hashes ^= hashes >> np.uint32(15)
            hashes += shifted
            hashes *= np.uint32(0x9E3779B1)
            buckets = (hashes >> np.uint32(32 - self.bits)).astype(np.intp)
            buckets[is_past_end] = self.buckets
            yield buckets


@dataclass(frozen=True)
class LanguageModel:
    """``log_likelihoods`` has one row per language and one column per bucket, plus a trailing column of zeros."""

    ngrams: NGrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        best_index = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            code_points, starts = _encode_code_points(texts)
            log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
            # The buckets and text start offsets form a sparse matrix in CSR format.
            for buckets in self.ngrams.of(code_points):
                for total, weights in zip(log_joint, self.log_likelihoods):
                    total += np.add.reduceat(
                        weights.take(buckets), starts, dtype=np.float64
                    )
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            best_index = np.where(has_letter, log_joint.argmax(axis=0), best_index)
            score = np.where(
                has_letter,
                1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0),
                score,
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_index)
        return pa.StructArray.from_arrays([predictions, score], ["lang_pred", "score"])


def fit_language_model(
    labelled: DataFrame, ngrams: NGrams = NGrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit the model by counting the n-grams of each full ``text`` by ``lang``, skipping rows where either is null.

    Counts are pre-aggregated within each task, so only one value per language and bucket is shuffled and collected.
    """
    train_df = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    ).select("lang", valid_text())
    max_languages = MAX_MODEL_CELLS // ngrams.buckets
    doc_counts = dict(
        train_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {ngrams.bits} bits"
        )
    languages = tuple(sorted(doc_counts))

    prepare_workers(train_df.sparkSession)
    partial_counts = train_df.mapInArrow(
        partial(_count_ngrams, ngrams, languages), "cell int, seen long"
    )
    cells, cell_counts = columns(
        partial_counts.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow(),
        "cell",
        "seen",
    )
    counts = np.zeros((len(languages), ngrams.buckets))
    counts.flat[cells] = cell_counts

    # Ignore buckets never seen in training. Smoothing them would favour the language with the least text.
    is_observed = counts.any(axis=0)
    smoothed = counts[:, is_observed] + smoothing
    log_likelihoods = np.zeros((len(languages), ngrams.buckets + 1), np.float32)
    log_likelihoods[:, np.flatnonzero(is_observed)] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    class_counts = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(
        ngrams, languages, np.log(class_counts / class_counts.sum()), log_likelihoods
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, computed from the full ``text`` alone, without a shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the first language in code point order. Rows are scored independently, including duplicates. Existing
    columns with the same names as the added ones are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        _BATCH_BYTES,
    )
    return unwrap_rows(
        wrap_rows(docs, prediction=predict("text")).select("row", "prediction.*"),
        "lang_pred",
        "score",
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps the rest to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    code_points[0xD800:0xE000] = _SPACE
    all_characters = pa.array([code_points.tobytes().decode("utf-32-le")])
    normalised = pc.utf8_lower(
        pc.replace_substring_regex(all_characters, r"[^\pL\pM]", " ")
    )
    return np.frombuffer(normalised[0].as_py().encode("utf-32-le"), np.uint32)


def _encode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalised code points and text start offsets. Each text is space-padded and terminated by ``_END``."""
    padded = [f" {text or ''}  " for text in texts.to_pylist()]
    code_points = _build_letter_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    code_points[lengths_to_offsets(list(map(len, padded)))[1:] - 1] = _END
    is_space = code_points == _SPACE
    code_points = code_points[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    return code_points, np.append(0, np.flatnonzero(code_points == _END)[:-1] + 1)


def _count_ngrams(
    ngrams: NGrams, languages: tuple[str, ...], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), ngrams.buckets), np.int64)
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            lang_index = languages.index(language.as_py())
            for row_slice in text_slices(texts, 4 * _BATCH_BYTES):
                for buckets in ngrams.of(_encode_code_points(texts[row_slice])[0]):
                    counts[lang_index] += np.bincount(
                        buckets, minlength=ngrams.buckets + 1
                    )[:-1]
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells.astype(np.int32), "seen": counts.flat[cells]})
