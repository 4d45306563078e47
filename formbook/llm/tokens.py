"""Tokenize batches of texts into flat byte and word arrays. Null text is treated as empty."""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from formbook.llm.arrays import slice_by_size, segment_sums

CHUNK_BYTES = 4 << 20

# Translation tables that map separator bytes to spaces. The first splits on ASCII whitespace; the
# second splits on all non-alphanumeric ASCII and lowercases A-Z.
WHITESPACE_SPLIT_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
PUNCTUATION_SPLIT_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_SPACE = ord(" ")
_DIGEST_BYTES = 64
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about `max_bytes` each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), max_bytes
    )


def concat_utf8(
    texts: pa.Array | pa.ChunkedArray, terminator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Append `terminator` to each text and return the concatenated UTF-8 bytes and text offsets."""
    raw = texts.cast(pa.binary()).fill_null(b"")
    joined = pc.binary_join_element_wise(raw, b"", terminator)
    if isinstance(joined, pa.ChunkedArray):
        joined = joined.combine_chunks()
    bounds = np.append(0, pc.binary_length(joined).to_numpy().cumsum(dtype=np.int64))
    return joined.buffers()[2].to_pybytes()[: bounds[-1]], bounds


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the segments of `data` between consecutive `bounds`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def remove_masked_bytes(
    data: bytes, bounds: np.ndarray, remove_mask: np.ndarray
) -> pa.Array:
    """Return each segment of `data` without the bytes flagged in `remove_mask`."""
    keep_mask = ~remove_mask
    sizes = segment_sums(keep_mask, bounds)
    return binary_array(
        np.frombuffer(data, np.uint8)[keep_mask], np.append(0, sizes.cumsum())
    )


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Text t contains words `bounds[t]` to `bounds[t + 1]` (exclusive). `spaced` holds all words with
    one space around each, where word w starts at `offsets[w]`. `raw` holds the original texts, each
    followed by a space, where text t starts at `raw_bounds[t]` and word w at `raw_starts[w]`.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        split_table: bytes = WHITESPACE_SPLIT_TABLE,
    ):
        self.raw, self.raw_bounds = concat_utf8(texts, b" ")
        data = np.frombuffer((b" " + self.raw).translate(split_table), np.uint8)
        in_word = data != _SPACE
        word_edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.raw_starts = word_edges[::2].copy()
        self.bounds = np.searchsorted(self.raw_starts, self.raw_bounds)
        self.counts = np.diff(self.bounds)
        self.spaced = data[np.append(True, in_word[1:] | in_word[:-1])]
        self.offsets = np.append(1, word_edges[1::2] - self.raw_starts + 1).cumsum()

    def abbreviated(self) -> "Words":
        """Replace words of 64 or more bytes in `spaced` with their SHA-256 hex digest, in place."""
        sizes = np.diff(self.offsets) - 1
        parts = []
        prev_end = 0
        for word_index in np.flatnonzero(sizes >= _DIGEST_BYTES):
            start = self.offsets[word_index]
            end = self.offsets[word_index + 1] - 1
            parts += [
                self.spaced[prev_end:start],
                sha256(self.spaced[start:end]).hexdigest().encode(),
            ]
            prev_end = end
        if parts:
            self.spaced = np.frombuffer(
                b"".join([*parts, self.spaced[prev_end:]]), np.uint8
            )
            self.offsets = np.append(1, sizes.clip(max=_DIGEST_BYTES) + 1).cumsum()
        return self

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encode(self) -> tuple[np.ndarray, bytes]:
        """Dictionary-encode the words into ids and a vocabulary of space-terminated entries."""
        encoded = binary_array(self.spaced, self.offsets).dictionary_encode()
        return encoded.indices.to_numpy(), concat_utf8(encoded.dictionary)[0]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        word_ids, vocabulary = self.encode()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.split()), np.uint64
        )[word_ids]


def vocabulary_array(vocabulary: bytes) -> pa.Array:
    """Split a vocabulary from `Words.encode` into an array of entries."""
    return pc.split_pattern(pa.array([vocabulary], pa.binary()), b" ").flatten()[:-1]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _ODD_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def hash_ngrams(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of `length` tokens, computed by prefix doubling."""
    hashes, width = tokens.astype(np.uint64), 1
    while width < length:
        step = min(width, length - width)
        hashes = (
            mix_bits(hashes[:-step] ^ np.uint64(width)) * np.uint64(2 * width + 1)
            + hashes[step:]
        )
        width += step
    return mix_bits(mix_bits(hashes))
