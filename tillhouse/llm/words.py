"""Vectorized tokenization of text batches into words and word shingles, without a Python loop over the words."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import (
    iter_bounded_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Bytes of text that a task unpacks in memory at once. A text larger than this gets its own batch.
BATCH_BYTES = 2 << 20


def build_tokenizer_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps the given ASCII separators to spaces."""
    separator_set = set(separators)
    return bytes(32 if byte in separator_set else byte for byte in range(256)).lower()


SPACE_SEPARATED = build_tokenizer_table(b" \t\n\v\f\r")
ALPHANUMERIC = build_tokenizer_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order, dictionary-encoded as indices into ``vocabulary``."""

    codes: np.ndarray
    vocabulary: pa.StringArray
    counts: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def shingles(self, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the shingle count per text and the word codes at each shingle position.

        A non-empty text with fewer than ``width`` words yields one shingle, padded with -1.
        """
        counts = np.where(self.counts > 0, np.maximum(self.counts - width + 1, 1), 0)
        offsets = lengths_to_offsets(self.counts)
        padded = np.insert(self.codes, np.repeat(offsets[1:], width - 1), -1)
        starts = concat_ranges(
            offsets[:-1] + (width - 1) * np.arange(len(counts)), counts
        )
        return counts, [padded[position:][starts] for position in range(width)]

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle count per text and a 64-bit hash of each shingle that is stable across batches."""
        counts, codes_by_position = self.shingles(width)
        word_hashes = np.append(self.vocabulary_hashes(), np.uint64(0))
        hashes = np.zeros(counts.sum(), np.uint64)
        for codes in codes_by_position:
            word_hashes = mix64(word_hashes)
            hashes += word_hashes[codes]
        return counts, mix64(hashes)


def split_words(texts: pa.Array | pa.ChunkedArray, table: bytes) -> TokenizedTexts:
    """Tokenize texts using a table from ``build_tokenizer_table``. A null text yields no words."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, content = pa.concat_arrays(
        [texts.cast(pa.string()).fill_null("")]
    ).buffers()
    translated = pa.StringArray.from_buffers(
        len(texts), offsets, pa.py_buffer(content.to_pybytes().translate(table))
    )
    tokens = pc.ascii_split_whitespace(translated)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Drop the empty tokens produced by leading or trailing whitespace.
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    return TokenizedTexts(
        codes[is_word],
        encoded.dictionary,
        np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]),
    )


def text_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``batch_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], batch_bytes):
            yield batch[row_slice]
