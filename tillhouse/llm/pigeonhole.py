"""Executor-side pigeonhole filter for set similarity joins, based on Deng, Li, Wen and Feng (VLDB 2015).

Two sets that meet the similarity threshold differ in at most H shingles. The shingle universe is hash-partitioned into
segments. A set allocates each segment a budget of 0, 1 or 2, H + 1 in total. A similar set must then differ in some
segment by less than that segment's budget: either by no shingles, so that their subsets there are equal, or by one,
so that one subset equals the other after a single deletion.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tillhouse.llm.arrays import (
    columns,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_runs,
    unpack_list_array,
)
from tillhouse.llm.words import SPACE_SEPARATED, split_words

# Maximum set size of each size band. A pair is searched for in the band of its smaller set.
BAND_UPPER_BOUNDS = np.ceil(1.5 ** np.arange(54)).astype(np.int64)

PACKED_POSTINGS_SCHEMA = "bucket int, postings binary"

# Screening only checks whether a subset is shared, so a signature collision there adds work but no false negatives.
_SUBSET_POSTING_DTYPE = np.dtype(
    [("signature", "u4"), ("doc_id", "i8"), ("band", "i1"), ("spread", "?")]
)
_NEIGHBOUR_POSTING_DTYPE = np.dtype(
    [
        ("signature", "u8"),
        *_SUBSET_POSTING_DTYPE.descr[1:],
        ("segment", "i4"),
        ("deleted", "?"),
        ("oddness", "i1"),
    ]
)
# A signature with more postings than this in one batch is a hot key, and is spread over all buckets.
_BATCH_HOT_THRESHOLD = 2


class _Segments(NamedTuple):
    """The concatenated segments of several sets, and their shingles."""

    owner: np.ndarray
    number: np.ndarray
    checksum: np.ndarray
    shingles: np.ndarray
    segment_of_shingle: np.ndarray


@dataclass(frozen=True)
class Pigeonhole:
    width: int
    threshold: Fraction

    def max_difference(self, size):
        """Return H, the maximum symmetric difference of a similar pair whose smaller set has at most this size."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def screening_segments(self) -> np.ndarray:
        """Return the screening segment count per band: enough for budgets of 1 alone, with a fifth to spare."""
        return self.max_difference(BAND_UPPER_BOUNDS) * 5 // 4 + 3

    def index_segments(self) -> np.ndarray:
        """Return the index segment count per band. Budgets of 2 allow fewer, larger segments than in screening."""
        return self.max_difference(BAND_UPPER_BOUNDS) * 3 // 4 + 2

    def profiles(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return the size and a 128-bit fingerprint of each document's shingle set."""
        sets = self._sets(docs["text"])
        sizes = [len(shingles) for shingles in sets]
        fingerprints = [xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return pa.record_batch(
            {"doc_id": docs["doc_id"], "n_shingles": sizes, "fingerprint": fingerprints}
        )

    def subset_postings(self, num_buckets: int, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Emit a posting for every segment's subset, in each band in which the document could have a match."""
        sets = self._sets(docs["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        min_bands = np.searchsorted(
            BAND_UPPER_BOUNDS,
            -(-sizes * self.threshold.numerator // self.threshold.denominator),
        )
        # A set with H = 0 can only match its exact duplicates.
        band_counts = np.where(
            self.max_difference(sizes) > 0,
            np.searchsorted(BAND_UPPER_BOUNDS, sizes) - min_bands + 1,
            0,
        )
        rows = lengths_to_run_ids(band_counts)
        bands = concat_ranges(min_bands, band_counts)
        segments = _split_into_segments(
            [sets[row] for row in rows], bands, self.screening_segments()
        )

        signatures = mix64(segments.checksum)
        postings = np.zeros(len(segments.owner), _SUBSET_POSTING_DTYPE)
        postings["doc_id"], postings["band"] = (
            docs["doc_id"].to_numpy()[rows[segments.owner]],
            bands[segments.owner],
        )
        return _pack_postings(postings, signatures, num_buckets)

    def neighbourhood_postings(
        self, num_buckets: int, docs: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Emit postings for every segment's subset and each of its single-shingle deletions, in the given ``bands``."""
        sets, (band_counts, bands) = self._sets(docs["text"]), unpack_list_array(
            docs["bands"]
        )
        rows = lengths_to_run_ids(band_counts)
        segments = _split_into_segments(
            [sets[row] for row in rows], bands.astype(np.int64), self.index_segments()
        )

        signatures = mix64(
            np.concatenate(
                [
                    segments.checksum,
                    segments.checksum[segments.segment_of_shingle] - segments.shingles,
                ]
            )
        )
        segment_idx = np.concatenate(
            [np.arange(len(segments.owner)), segments.segment_of_shingle]
        )
        postings = np.zeros(len(segment_idx), _NEIGHBOUR_POSTING_DTYPE)
        set_idx = segments.owner[segment_idx]
        for name in ("doc_id", "oddness"):
            postings[name] = docs[name].to_numpy()[rows[set_idx]]
        postings["band"], postings["segment"] = (
            bands[set_idx],
            segments.number[segment_idx],
        )
        postings["deleted"][len(segments.owner) :] = True
        return _pack_postings(postings, signatures, num_buckets)

    def allocate(self, postings: pa.Table) -> pa.Table:
        """Allocate one document's budget of H + 1 in one band to the shortest lists, and return the lists to probe.

        ``postings`` holds only those that share their list with another; the document's other segments have zero cost.
        """
        doc_id, band, size = (
            postings[name][0].as_py() for name in ("doc_id", "band", "n_shingles")
        )
        column_names = ("segment", "deleted", "subsets", "deletions", "list", "anchor")
        segment, deleted, subsets, deletions, list_ids, anchors = columns(
            postings, *column_names
        )
        num_segments = self.index_segments()[band]
        first_unit_cost = np.bincount(
            segment, np.where(deleted, 0, subsets - 1), num_segments
        )
        second_unit_cost = np.bincount(
            segment, np.where(deleted, subsets, deletions), num_segments
        )

        # A segment's second unit requires its first, so it never ranks as cheaper. Sorting then gives the greedy choice.
        units_by_cost = np.argsort(
            np.concatenate(
                [first_unit_cost, np.maximum(first_unit_cost, second_unit_cost)]
            ),
            kind="stable",
        )
        selected_units = units_by_cost[
            : self.max_difference(min(size, BAND_UPPER_BOUNDS[band])) + 1
        ]
        budget = np.bincount(selected_units % num_segments, minlength=num_segments)[
            segment
        ]

        probe_subsets = np.where(
            deleted, (budget == 2) & (subsets > 0), (budget > 0) & (subsets > 1)
        )
        probe_deletions = ~deleted & (budget == 2) & (deletions > 0)
        probed_idx = np.flatnonzero(probe_subsets | probe_deletions)
        anchor_idx = probed_idx[
            np.lexsort(
                (anchors[probed_idx], postings["oddness"].to_numpy()[probed_idx])
            )[:1]
        ]
        return pa.table(
            {
                "doc_id": pa.array([doc_id], pa.int64())[: len(anchor_idx)],
                "subset_lists": pa.array([np.unique(list_ids[probe_subsets])])[
                    : len(anchor_idx)
                ],
                "deletion_lists": pa.array([np.unique(list_ids[probe_deletions])])[
                    : len(anchor_idx)
                ],
                "oddness": postings["oddness"].take(anchor_idx),
                "anchor": anchors[anchor_idx],
            }
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        counts, hashes = split_words(texts, SPACE_SEPARATED).shingle_hashes(self.width)
        offsets = lengths_to_offsets(counts)
        for doc_hashes in np.split(hashes, offsets[1:-1]):
            doc_hashes.sort()
        distinct_idx, _ = find_runs(hashes, lengths_to_run_ids(counts))
        return np.split(
            hashes[distinct_idx], np.searchsorted(distinct_idx, offsets[1:-1])
        )


def shared_subsets(bucket: pa.Table) -> pa.Table:
    """Return the subset postings of a bucket that share their signature with another posting."""
    postings, _, lengths = _inverted_lists(bucket, _SUBSET_POSTING_DTYPE)
    shared = postings[np.repeat(lengths > 1, lengths) | postings["spread"]]
    return pa.table({name: shared[name].copy() for name in ("doc_id", "band")})


def matching_postings(bucket: pa.Table) -> pa.Table:
    """Return the neighbourhood postings of a bucket that can match, each with its posting list id in ``list``.

    Two deletions never match each other. A complete list's id is a hash of its members, which deduplicates the
    hundreds of lists that two near-duplicates share.
    """
    postings, starts, lengths = _inverted_lists(bucket, _NEIGHBOUR_POSTING_DTYPE)
    is_incomplete = np.logical_or.reduceat(postings["spread"], starts)
    can_match = is_incomplete | (
        (lengths > 1) & np.logical_or.reduceat(~postings["deleted"], starts)
    )
    member_hashes = mix64(
        mix64(postings["doc_id"])
        + (2 * postings["band"] + postings["deleted"]).astype(np.uint64)
    )
    list_ids = np.where(
        is_incomplete,
        postings["signature"][starts],
        np.add.reduceat(member_hashes, starts),
    ).astype(np.int64)
    candidates = postings[np.repeat(can_match, lengths)]
    fields = {
        name: candidates[name].copy()
        for name in ("doc_id", "band", "segment", "deleted", "oddness")
    }
    return pa.table(
        fields | {"list": np.repeat(list_ids[can_match], lengths[can_match])}
    )


def _split_into_segments(
    sets: list[np.ndarray], bands: np.ndarray, segments_by_band: np.ndarray
) -> _Segments:
    """Partition each sorted set into its band's segments by hash range."""
    counts = segments_by_band[bands]
    sizes = np.array([len(shingle_set) for shingle_set in sets], np.int64)
    shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
    local_segment = (shingles >> np.uint64(33)).astype(np.int64) * np.repeat(
        counts, sizes
    ) >> 31
    segment_of_shingle = (
        np.repeat(lengths_to_offsets(counts)[:-1], sizes) + local_segment
    )
    set_idx = lengths_to_run_ids(counts)
    segment_numbers = concat_ranges(np.zeros_like(counts), counts)

    # A subset's checksum is additive, so deleting a shingle only takes a subtraction.
    prefix_sums = np.append(np.uint64(0), np.cumsum(shingles))
    sums = np.diff(
        prefix_sums[
            lengths_to_offsets(np.bincount(segment_of_shingle, minlength=len(set_idx)))
        ]
    )
    return _Segments(
        set_idx,
        segment_numbers,
        sums + mix64(bands[set_idx] << 32 | segment_numbers),
        shingles,
        segment_of_shingle,
    )


def _pack_postings(
    postings: np.ndarray, signatures: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Serialize the postings into one row per signature bucket, using a few bytes per posting.

    A hot signature's postings are flagged as ``spread``, and only one is routed by signature. The others are
    partitioned by document to avoid skew, so that no task receives a large group of near-duplicates.
    """
    order = np.argsort(signatures)
    starts, lengths = find_runs(signatures[order])
    is_hot = lengths > _BATCH_HOT_THRESHOLD
    postings["signature"] = signatures
    postings["spread"][order[concat_ranges(starts[is_hot], lengths[is_hot])]] = True
    partition_keys = signatures.copy()
    rerouted_idx = order[concat_ranges(starts[is_hot] + 1, lengths[is_hot] - 1)]
    partition_keys[rerouted_idx] = mix64(postings["doc_id"][rerouted_idx])

    bucket_ids = (
        (partition_keys >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts, lengths = find_runs(bucket_ids[order])
    # Transpose the records into byte planes, so that ids and flags compress very well in the shuffle.
    records = postings.view(np.uint8).reshape(-1, postings.itemsize).take(order, axis=0)
    planes = [
        records[start : start + length].T.tobytes()
        for start, length in zip(starts, lengths)
    ]
    nonempty_buckets = bucket_ids[order[starts]].astype(np.int32)
    return pa.record_batch(
        {"bucket": nonempty_buckets, "postings": pa.array(planes, pa.binary())}
    )


def _inverted_lists(
    bucket: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's postings sorted by signature, with the start and length of each posting list."""
    parts = [
        np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, -1)
        for planes in bucket["postings"].to_pylist()
    ]
    records = np.concatenate(parts, axis=1).T.copy()
    order = np.argsort(records.view(dtype)["signature"].ravel())
    postings = records.take(order, axis=0).view(dtype).ravel()
    return postings, *find_runs(postings["signature"])
