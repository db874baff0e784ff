"""Exact Jaccard similarity, computed between blocks of documents to avoid materializing a row per candidate pair."""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import columns, lengths_to_run_ids, find_runs
from tillhouse.llm.words import SPACE_SEPARATED, split_words
from tillhouse.operators.joins import lookup

# A document's role in a group: a member (HOST), compared with it (GUEST), or compared with its own group (OWN_GUEST).
HOST, GUEST, OWN_GUEST = range(3)

# Target number of shingles per block. A fixed overhead per document also bounds the number of documents.
BLOCK_SHINGLES = 1 << 18
_DOCUMENT_OVERHEAD = 256
_COLUMN_BATCH_SIZE = 2048


class BlockComparison(NamedTuple):
    """Result of comparing a host block with a guest block. The matrices have a row per host and a column per guest."""

    hosts: pa.Table
    guests: pa.Table
    common: np.ndarray
    union: np.ndarray
    linked: np.ndarray


def compare_blocks(
    assignments: DataFrame,
    documents: DataFrame,
    width: int,
    threshold: Fraction,
    result_fn: Callable[[BlockComparison], pa.Table],
    schema: str,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Compare each group's guests with its hosts, and return the output of ``result_fn`` for each comparison.

    ``assignments`` contains the group key (``anchor``, ``closed``) plus ``doc_id``, ``n_shingles`` and ``role``,
    and is read several times. ``documents`` provides ``text`` and ``copies``. Both sides of a large group are
    split into blocks, and each pair of blocks is processed by a single task.
    """
    group_key = ["anchor", "closed"]
    is_host = F.col("role") == HOST
    weight = F.col("n_shingles") + _DOCUMENT_OVERHEAD
    sides = {"host": is_host, "guest": ~is_host}
    aggs = [
        F.ceil(F.sum(F.when(cond, weight)) / block_shingles).alias(f"{side}_blocks")
        for side, cond in sides.items()
    ]
    block_counts = assignments.groupBy(*group_key).agg(*aggs).dropna()

    df = lookup(assignments, block_counts, group_key, "inner").join(
        documents.select("doc_id", "copies", "text"), "doc_id"
    )
    for side, cond in sides.items():
        block_id = F.pmod(F.xxhash64("doc_id"), F.col(f"{side}_blocks"))
        blocks = F.when(cond, F.array(block_id)).otherwise(
            F.sequence(F.lit(0), F.col(f"{side}_blocks") - 1)
        )
        df = df.withColumn(f"{side}_block", F.explode(blocks))
    cells = df.groupBy(*group_key, "host_block", "guest_block")
    return cells.applyInArrow(
        lambda cell: result_fn(_compare(cell, width, threshold)), schema
    )


def spanning_links(comparison: BlockComparison) -> pa.Table:
    """Map each linked document to the smallest id in its connected component within this comparison."""
    (host_ids,), (guest_ids,) = columns(comparison.hosts, "doc_id"), columns(
        comparison.guests, "doc_id"
    )
    ids, inverse = np.unique(np.concatenate([host_ids, guest_ids]), return_inverse=True)
    host_idx, guest_idx = np.nonzero(comparison.linked)
    left = inverse[host_idx]
    right = inverse[len(host_ids) + guest_idx]
    roots = np.arange(len(ids))
    linked = np.unique(
        inverse[
            np.concatenate(
                [comparison.linked.any(axis=1), comparison.linked.any(axis=0)]
            )
        ]
    )
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    anchors = np.resize(comparison.hosts["anchor"].to_numpy(), len(linked))
    return pa.table(
        {"anchor": anchors, "doc_id": ids[linked], "root": ids[roots[linked]]}
    )


def linked_pairs(comparison: BlockComparison) -> pa.Table:
    host_idx, guest_idx = np.nonzero(comparison.linked)
    ids = (
        comparison.hosts["doc_id"].to_numpy()[host_idx],
        comparison.guests["doc_id"].to_numpy()[guest_idx],
    )
    similarity = (
        comparison.common[host_idx, guest_idx] / comparison.union[host_idx, guest_idx]
    )
    return pa.table(
        {
            "doc_id": np.minimum(*ids),
            "other_id": np.maximum(*ids),
            "similarity": similarity,
        }
    )


def partner_counts(comparison: BlockComparison) -> pa.Table:
    """Count each document's matches in this comparison, weighted by their ``copies``."""
    hosts, guests = (
        columns(side, "doc_id", "copies")
        for side in (comparison.hosts, comparison.guests)
    )
    match_counts = np.concatenate(
        [comparison.linked @ guests[1], hosts[1] @ comparison.linked]
    )
    return pa.table(
        {"doc_id": np.concatenate([hosts[0], guests[0]]), "partners": match_counts}
    )


def _compare(cell: pa.Table, width: int, threshold: Fraction) -> BlockComparison:
    cell = cell.sort_by("role")
    ids, roles = columns(cell, "doc_id", "role")
    num_hosts = int((roles == HOST).sum())
    shingles, doc_idx = _exact_shingle_sets(cell["text"], width)
    set_sizes = np.bincount(doc_idx, minlength=len(ids))
    intersection = _intersection_sizes(shingles, doc_idx, ids, num_hosts)
    union = set_sizes[:num_hosts, None] + set_sizes[num_hosts:] - intersection
    # Two members of a group are compared twice, once in each role. Count the pair only when the guest id is greater.
    is_eligible = (roles[num_hosts:] == GUEST) | (
        ids[:num_hosts, None] < ids[num_hosts:]
    )
    linked = (
        intersection * threshold.denominator >= union * threshold.numerator
    ) & is_eligible
    return BlockComparison(
        cell[:num_hosts], cell[num_hosts:], intersection, union, linked
    )


def _exact_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (shingle, text index) pairs. Shingles are identified by their words, not by a hash."""
    counts, word_codes = split_words(texts, SPACE_SEPARATED).shingles(width)
    packed = pa.py_buffer(np.stack(word_codes, axis=1).astype(np.int32))
    codes = (
        pa.Array.from_buffers(pa.binary(4 * width), len(word_codes[0]), [None, packed])
        .dictionary_encode()
        .indices
    )
    pairs = np.sort(
        codes.to_numpy().astype(np.int64) << 32 | lengths_to_run_ids(counts)
    )
    pairs = pairs[find_runs(pairs)[0]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _intersection_sizes(
    shingles: np.ndarray, doc_idx: np.ndarray, ids: np.ndarray, num_hosts: int
) -> np.ndarray:
    """Compute intersection sizes by multiplying 0/1 matrices over the shingles a host shares with another document."""
    starts, lengths = find_runs(shingles)
    on_both_sides = (doc_idx[starts] < num_hosts) & (
        doc_idx[starts + lengths - 1] >= num_hosts
    )
    is_shared = on_both_sides & (
        np.minimum.reduceat(ids[doc_idx], starts)
        < np.maximum.reduceat(ids[doc_idx], starts)
    )
    doc_idx = doc_idx[np.repeat(is_shared, lengths)]
    col_idx = lengths_to_run_ids(lengths[is_shared])

    intersection = np.zeros((num_hosts, len(ids) - num_hosts), np.int64)
    for start, length in zip(*find_runs(col_idx // _COLUMN_BATCH_SIZE)):
        chunk = slice(start, start + length)
        incidence = np.zeros(
            (len(ids), col_idx[chunk][-1] % _COLUMN_BATCH_SIZE + 1), np.float32
        )
        incidence[doc_idx[chunk], col_idx[chunk] % _COLUMN_BATCH_SIZE] = 1
        intersection += (incidence[:num_hosts] @ incidence[num_hosts:].T).astype(
            np.int64
        )
    return intersection
