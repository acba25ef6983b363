"""Flat-array helpers for batches of text: Arrow buffers, word splitting and segment sums."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based offsets and a zero-copy view of the bytes of a non-null string array."""
    if len(texts) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    is_large_type = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large_type else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def strings_from_buffers(offsets: np.ndarray, data) -> pa.Array:
    """Build an Arrow string array from ``offsets`` into UTF-8 ``data``."""
    buffers = pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def get_list_buffers(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based offsets and the flattened values of a non-null numeric list array."""
    return (
        lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
        lists.flatten().to_numpy(),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each segment, concatenated in segment order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` along the first axis. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


@dataclass(frozen=True)
class Words:
    """The words of a batch, dictionary-encoded so that each distinct word is processed only once.

    Words are delimited by ASCII whitespace: space and the controls from tab to carriage return.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces empty strings, which must be dropped.
        empty_indices = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        return cls(
            encoded.dictionary,
            np.delete(ids, empty_indices),
            offsets - empty_indices.searchsorted(offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.ids]

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, which has one value per vocabulary entry, over each text's words."""
        return segment_sums(vocab_values.take(self.ids, axis=0), self.offsets)
