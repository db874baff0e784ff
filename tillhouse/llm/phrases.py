"""Phrase and proximity search in the postings of one index segment."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    unpack_list_array,
)
from tillhouse.llm.words import ALPHANUMERIC, split_words

_CANDIDATE_BATCH_SIZE = 1 << 20
_POSITION_SENTINEL = 1 << 62


class Phrases(NamedTuple):
    """Word n-grams of the items. ``windows`` has one row of term ids per n-gram, padded with -1 for short items."""

    terms: pa.Array
    windows: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, width: int) -> "Phrases":
        words = split_words(items["text"], ALPHANUMERIC)
        counts, term_columns = words.shingles(width)
        distinct = np.unique(
            np.stack(
                [lengths_to_run_ids(counts).astype(np.int32), *term_columns], axis=1
            ),
            axis=0,
        )
        return cls(
            words.vocabulary,
            distinct[:, 1:],
            distinct[:, 0],
            items["item_id"].combine_chunks(),
        )


class Segment:
    """The positional postings and document start offsets of one index segment."""

    def __init__(
        self, terms: pa.Array, positions: pa.Array, document_starts: np.ndarray
    ):
        self._terms = terms
        self._document_starts = document_starts
        self._lengths, self._positions = unpack_list_array(positions)
        self._starts = lengths_to_offsets(self._lengths)
        # Pack all postings into one sorted array of (term, position) keys, so that one binary search covers many terms.
        self._keys = np.concatenate(
            [
                [-_POSITION_SENTINEL],
                lengths_to_run_ids(self._lengths) << 32 | self._positions,
                [_POSITION_SENTINEL],
            ]
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._document_starts, positions, side="right") - 1

    def search(self, phrases: Phrases, slop: int) -> np.ndarray:
        """Return (item, start, end) rows for the spans that match each item's windows, merging overlapping spans.

        A window matches where its words appear in order in one document, with at most ``slop`` other words among them.
        """
        return _merge_spans(
            np.concatenate(
                [
                    np.zeros((0, 3), np.int64),
                    *map(_merge_spans, self._occurrences(phrases, slop)),
                ]
            )
        )

    def _occurrences(self, phrases: Phrases, slop: int) -> Iterator[np.ndarray]:
        missing_id = len(self._terms)
        local_ids = np.append(
            pc.index_in(phrases.terms, self._terms).fill_null(missing_id).to_numpy(), -1
        ).astype(np.int32)
        has_all_terms = (local_ids[phrases.windows] != missing_id).all(axis=1)
        windows = local_ids[phrases.windows[has_all_terms]]
        items = phrases.items[has_all_terms]
        frequencies = np.append(self._lengths, np.iinfo(np.int32).max).astype(np.int32)[
            windows
        ]
        for batch in iter_bounded_slices(
            frequencies.min(axis=1) + windows.shape[1], _CANDIDATE_BATCH_SIZE
        ):
            matched_idx, starts, ends = self._intersect(
                windows[batch].astype(np.int64),
                frequencies[batch].argsort(axis=1),
                slop,
            )
            yield np.stack([items[batch][matched_idx], starts, ends], axis=1)

    def _intersect(
        self, windows: np.ndarray, frequency_order: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Intersect each window's posting lists, rarest term first, checking every term at its relative offset."""
        rarest_terms = windows[np.arange(len(windows)), frequency_order[:, 0]]
        window_idx = lengths_to_run_ids(self._lengths[rarest_terms])
        anchor = self._positions[
            concat_ranges(self._starts[rarest_terms], self._lengths[rarest_terms])
        ].astype(np.int64)
        for slots in frequency_order.T[1:]:
            term = windows[window_idx, slots[window_idx]]
            offset = slots[window_idx] - frequency_order[window_idx, 0]
            min_position = anchor + offset - slop * (offset < 0)
            term_matches = (term < 0) | (
                self._next(term, min_position) <= min_position + slop
            )
            window_idx = window_idx[term_matches]
            anchor = anchor[term_matches]

        # Expanding outwards from the anchor to the nearest occurrences gives the shortest match around it.
        first = anchor
        last = anchor
        anchor_slot = frequency_order[window_idx, 0]
        for slot in range(windows.shape[1]):
            term = windows[window_idx, slot]
            last = np.where(
                (slot > anchor_slot) & (term >= 0), self._next(term, last + 1), last
            )
            last = np.minimum(last, anchor + windows.shape[1] + slop)
        for slot in reversed(range(windows.shape[1])):
            first = np.where(
                slot < anchor_slot,
                self._previous(windows[window_idx, slot], first - 1),
                first,
            )
            first = np.maximum(first, anchor - windows.shape[1] - slop)
        within_slop = last - first < (windows >= 0).sum(axis=1)[window_idx] + slop
        is_match = within_slop & (self.document_at(first) == self.document_at(last))
        return window_idx[is_match], first[is_match], last[is_match] + 1

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or a value far past the segment if it has none."""
        return self._keys[np.searchsorted(self._keys, (terms << 32) + positions)] - (
            terms << 32
        )

    def _previous(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._keys[
            np.searchsorted(self._keys, (terms << 32) + positions, side="right") - 1
        ] - (terms << 32)


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    items, starts, ends = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    running_max_end = np.maximum.accumulate(items << 32 | ends)
    group_starts = np.flatnonzero(
        (items << 32 | starts) >= np.append(0, running_max_end)[:-1]
    )
    return np.stack(
        [
            items[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
        ],
        axis=1,
    )
