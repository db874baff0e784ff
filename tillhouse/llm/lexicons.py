"""Learns lexicons of words and stems that indicate toxicity from labelled texts in any language."""

from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    find_runs,
)
from tillhouse.llm.frames import map_text_batches, make_text_udf
from tillhouse.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from tillhouse.operators.scratch import materialize

# A term is a word, or a stem of one of these lengths followed by *.
STEM_LENGTHS = range(3, 9)
_UNICODE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_COUNT_COLUMNS = ("toxic_texts", "texts", "toxic_uses", "uses")


class LexiconRule(NamedTuple):
    """Minimum toxic fractions of a term's uses and of the texts containing it. A use is a distinct text-word pair."""

    uses: float
    texts: float


LEXICON_RULES = {
    "learned_strict": LexiconRule(0.85, 0.75),
    "learned_likely": LexiconRule(0.75, 0.4),
    "learned_broad": LexiconRule(0.45, 0.3),
}
# A stem is redundant if a longer term covers at least this fraction of its toxic uses.
_STEM_COVERAGE_THRESHOLD = 0.85
# Two texts agree on all n independent MinHash values with probability similarity ** n.
_NUM_MIN_HASHES = 4


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts, replacing typographic punctuation with spaces and nulls with empty strings."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), _UNICODE_PUNCTUATION, " "
    )


def iter_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length, with null where a word is too short."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        wildcard = pc.if_else(pc.greater_equal(lengths, length), "*", None)
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), wildcard, ""
        )


def get_text_word_pairs(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word code) pairs."""
    return _distinct_pairs(lengths_to_run_ids(words.counts), words.codes)


def learn_lexicons(labelled: DataFrame, max_terms: int) -> dict[str, list[str]]:
    """Learn one lexicon per entry of ``LEXICON_RULES`` from the ``text`` and ``toxic`` columns of all rows.

    Exact duplicates and most near-duplicates count once; otherwise, ordinary words in a heavily duplicated toxic text
    would appear toxic. Duplicates must agree on several MinHash values, since one may come from shared boilerplate.
    At most ``max_terms`` terms are selected in total. Redundant stems don't count towards that limit.
    """
    fingerprint_udf = make_text_udf(
        labelled.sparkSession, _compute_minhash_fingerprints, "long"
    )
    deduplicated = labelled.groupBy(
        fingerprint_udf("text").alias("sketch"), "toxic"
    ).agg(F.min("text").alias("text"))
    schema = ", ".join(["term string", *(f"{name} long" for name in _COUNT_COLUMNS)])
    partial_counts = map_text_batches(
        deduplicated.drop("sketch"), count_terms, schema, limit=4 << 20
    )
    totals = partial_counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    terms = materialize(totals.filter("toxic_texts >= 2 OR term = '*'"))

    overall = terms.filter("term = '*'").first()
    base_rate = (overall.toxic_uses + 1) / (overall.uses + 2) if overall else 0.5
    toxic_rate = F.try_divide("toxic_uses", "uses")
    divergence = toxic_rate * F.log(toxic_rate / base_rate) + F.coalesce(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
    )
    # The evidence is a log-likelihood ratio. Among n terms, it can reach about ln(n) by chance alone.
    significant_terms = terms.withColumn("evidence", F.col("uses") * divergence).filter(
        F.col("evidence") > log(terms.count() + 1)
    )
    candidates = significant_terms.filter(
        toxic_rate >= max(base_rate, min(rule.uses for rule in LEXICON_RULES.values()))
    )
    pruned_terms = _drop_covered_stems(candidates)
    return _assign_to_lexicons(
        pruned_terms.orderBy(F.desc("evidence"), "term").limit(max_terms).collect()
    )


def _drop_covered_stems(terms: DataFrame) -> DataFrame:
    bare_term = F.replace("term", F.lit("*"))
    stems = [
        F.when(F.length(bare_term) >= n, F.concat(bare_term.substr(1, n), F.lit("*")))
        for n in STEM_LENGTHS
    ]
    term_stems = terms.withColumn("stem", F.explode(F.array(*stems))).filter(
        "stem <> term"
    )
    stem_coverage = term_stems.groupBy(F.col("stem").alias("term")).agg(
        F.max("toxic_uses").alias("longer")
    )
    is_uncovered = F.coalesce("longer", F.lit(0)) < _STEM_COVERAGE_THRESHOLD * F.col(
        "toxic_uses"
    )
    return terms.join(stem_coverage, "term", "left").filter(is_uncovered).drop("longer")


def _assign_to_lexicons(term_rows: list[Row]) -> dict[str, list[str]]:
    return {
        name: [
            row.term
            for row in term_rows
            if row.toxic_uses >= min_use_rate * row.uses
            and row.toxic_texts >= min_text_rate * row.texts
        ]
        for name, (min_use_rate, min_text_rate) in LEXICON_RULES.items()
    }


def count_terms(labelled: pa.RecordBatch) -> pa.RecordBatch:
    """Return the counts of each term in a batch. The wildcard term * holds the totals over all words."""
    words = split_words(normalise_texts(labelled["text"]), ALPHANUMERIC)
    (text_indices, codes), is_toxic = (
        get_text_word_pairs(words),
        labelled["toxic"].to_numpy() == 1,
    )
    batches = []
    for terms in (*iter_terms(words.vocabulary), pa.repeat("*", len(words.vocabulary))):
        encoded = terms.fill_null("").dictionary_encode()
        uses = text_indices, encoded.indices.to_numpy()[codes]
        counts = [
            np.bincount(term_codes[selector], minlength=len(encoded.dictionary))
            for row_indices, term_codes in (_distinct_pairs(*uses), uses)
            for selector in (is_toxic[row_indices], slice(None))
        ]
        batches.append(
            pa.record_batch(
                [encoded.dictionary, *counts], names=["term", *_COUNT_COLUMNS]
            )
        )
    term_counts = pa.concat_batches(batches)
    return term_counts.filter(pc.not_equal(term_counts["term"], ""))


def _distinct_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices << 32 | codes)
    pairs = pairs[find_runs(pairs)[0]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _compute_minhash_fingerprints(texts: pa.Array) -> pa.Array:
    """Combine each text's MinHash values into a single 64-bit fingerprint."""
    counts, hashes = split_words(texts, ALPHANUMERIC).shingle_hashes(5)
    fingerprints = np.zeros(len(counts), np.uint64)
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    for _ in range(_NUM_MIN_HASHES):
        fingerprints[counts > 0] ^= np.minimum.reduceat(hashes, starts)
        fingerprints = mix64(fingerprints)
        hashes = mix64(hashes)
    return pa.array(fingerprints.astype(np.int64))
