"""Executor-side NumPy and Arrow helpers for batch slicing, word tokenization and hashing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN_GAMMA = 0x9E3779B97F4A7C15

# Byte translation tables that map every word separator to a space.
LOWERCASE_TABLE = bytes(32 if 9 <= byte <= 13 else byte for byte in range(256)).lower()
STRIP_PUNCTUATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every element in the segments delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    offsets = np.flatnonzero(is_boundary)
    return values[offsets[:-1]], offsets[1:] - offsets[:-1]


def to_list_array(
    values: np.ndarray | pa.Array, offsets: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_single_row(**columns: np.ndarray | pa.Array) -> dict[str, pa.ListArray]:
    """Wrap each column's values in a single-row Arrow list array."""
    return {
        name: to_list_array(values, [0, len(values)])
        for name, values in columns.items()
    }


def flatten_list_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a numeric list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy()


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like ``to_list_array``, but pack each segment as raw bytes to avoid per-element overhead in Spark."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type[np.number]
) -> np.ndarray:
    """Decode a column produced by ``pack_binary`` into a flat NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = 1 << 20,
    measure: Callable[[pa.RecordBatch], pa.Array] = lambda batch: pc.binary_length(
        batch["text"]
    ),
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` to bound memory. A larger row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(measure(batch).to_numpy() + 64)
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + target_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each non-ASCII symbol with a space, preserving character positions."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``, a buffer of concatenated texts, each prefixed with a newline.

    Text i starts at byte ``text_starts[i]`` and contains the words in ``bounds[i]:bounds[i + 1]``.
    ``source`` holds the original bytes, before the translation table was applied.
    """

    source: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def split_words(texts: pa.Array, translation_table: bytes) -> WordSpans:
    """Tokenize texts into words, splitting on the bytes that ``translation_table`` maps to spaces."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    joined = b"\n".join([b"", *encoded, b" " * 8])
    data = np.frombuffer(joined.translate(translation_table), np.uint8)
    in_word = data != 32
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
    word_offsets = np.searchsorted(starts, text_starts)
    return WordSpans(
        np.frombuffer(joined, np.uint8), data, text_starts, starts, ends, word_offsets
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span's full contents to 64 bits. ``data`` needs seven bytes of padding after the last span."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (blocks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    pending_spans = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining_bytes = lengths[pending_spans] - offset
        next_blocks = (
            blocks[starts[pending_spans] + offset]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_spans] = mix64(hashes[pending_spans] ^ next_blocks)
        pending_spans = pending_spans[remaining_bytes > 8]
    for span in pending_spans:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_skipgrams(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the skip-gram formed by the words at ``offsets`` from each position where all of them exist."""
    count = max(len(hashes) - offsets[-1], 0)
    multipliers = mix64(np.array(offsets, np.uint64) + 1) | 1
    combined = np.zeros(count, np.uint64)
    for offset, multiplier in zip(offsets, multipliers):
        combined += hashes[offset : offset + count] * multiplier
    return combined
