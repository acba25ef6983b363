"""Segment-wise tokenization that produces the same token ids as tokenizing whole texts.

Tokens never span certain boundaries, such as the space before a word. Splitting at those
boundaries allows texts of any length to be encoded in evenly sized batches, and repeated segments
to be encoded only once, which is several times faster than encoding whole texts.
"""

import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from lanetally.llm.tasks import BATCH_BYTES
from lanetally.llm.texts import (
    lengths_to_offsets,
    segment_positions,
    get_string_buffers,
    strings_from_buffers,
)

MAX_CACHED_SEGMENTS = 1_000_000
MAX_CACHED_SEGMENT_BYTES = 48
# Tokenizer output uses about 1 KB per segment until the token ids are extracted.
_SEGMENTS_PER_CALL = 2048

# Split rules are validated on a probe text built from every length-3 sequence of these strings.
_PROBE_STRINGS = (
    *" \n\t\N{NO-BREAK SPACE}.,7é\N{COMBINING ACUTE ACCENT}語。▁",
    "'s",
    "Word",
)


def _build_byte_mask(byte_values) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_ASCII_LETTER = _build_byte_mask(string.ascii_letters.encode())
# UTF-8 leading bytes that cannot start a whitespace character.
_IS_NON_SPACE_BYTE = _build_byte_mask(
    chain(range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5))
)
# Final bytes of the space character and of SentencePiece's whitespace marker.
_IS_SPACE_END_BYTE = _build_byte_mask([ord(" "), "▁".encode()[-1]])
# UTF-8 encodings, as integers, of whitespace and of the bounds of the common Han range.
_WHITESPACE_UTF8_CODES = [
    int.from_bytes(char.encode()) for char in map(chr, range(0x3001)) if char.isspace()
]
_FIRST_HAN, _LAST_HAN = (int.from_bytes(char.encode()) for char in "\u4e00\u9fa5")


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` .json or SentencePiece .model file, serialized to tasks by value."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a tokenizer file, resolving a relative ``path`` against ``TOKENIZER_DIR`` if set."""
        resolved_path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if resolved_path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(resolved_path.suffix, resolved_path.read_bytes())


def before_words(before: np.ndarray, here: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Return the positions of single spaces that precede a word."""
    positions = np.flatnonzero(here == ord(" "))
    return positions[
        ~_IS_SPACE_END_BYTE[before[positions]] & _IS_NON_SPACE_BYTE[after[positions]]
    ]


def at_line_ends(before: np.ndarray, here: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Return the ``before_words`` positions plus newlines that follow non-whitespace."""
    positions, preceding = _get_preceding_bytes(before, here == ord("\n"))
    is_whitespace = np.isin(
        [preceding & 0xFF, preceding & 0xFFFF, preceding], _WHITESPACE_UTF8_CODES
    ).any(axis=0)
    return np.concatenate(
        [before_words(before, here, after), positions[~is_whitespace]]
    )


def in_any_script(
    before: np.ndarray, here: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """Return the ``at_line_ends`` positions plus periods and commas after ASCII or Han letters."""
    ascii_splits = np.flatnonzero((here == ord(".")) | (here == ord(",")))
    ascii_splits = ascii_splits[_IS_ASCII_LETTER[before[ascii_splits]]]
    positions, preceding = _get_preceding_bytes(before, here[:-1] == 0xE3)
    is_cjk_punct = (after[positions] == 0x80) & np.isin(
        after[positions + 1], (0x81, 0x82)
    )
    han_splits = positions[
        is_cjk_punct & (_FIRST_HAN <= preceding) & (preceding <= _LAST_HAN)
    ]
    return np.concatenate([at_line_ends(before, here, after), ascii_splits, han_splits])


def _get_preceding_bytes(
    before: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``mask`` positions with three preceding bytes, and those bytes as integers."""
    positions = np.flatnonzero(mask[2:]) + 2
    return positions, sum(
        before[positions - lag].astype(np.int64) << 8 * lag for lag in range(3)
    )


def nowhere(before: np.ndarray, here: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Return no split positions, for tokenizers whose tokens can span multiple words."""
    return np.zeros(0, np.int64)


@dataclass(frozen=True)
class _Encoded:
    """Segments and their token ids in flat arrays, which use a quarter of the memory of a dict."""

    segments: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, segments: pa.Array, ids: list[list[int]]) -> "_Encoded":
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        return cls(segments, np.fromiter(chain.from_iterable(ids), np.uint32), offsets)

    def ids_of(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the selected segments, and their offsets."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return self.ids[
            segment_positions(self.offsets[indices], lengths)
        ], lengths_to_offsets(lengths)

    def take(self, indices: np.ndarray) -> "_Encoded":
        return _Encoded(self.segments.take(indices), *self.ids_of(indices))

    def __add__(self, other: "_Encoded") -> "_Encoded":
        return _Encoded(
            pa.concat_arrays([self.segments, other.segments]),
            np.append(self.ids, other.ids),
            np.append(self.offsets, self.offsets[-1] + other.offsets[1:]),
        )


class Encoder:
    """Encodes text without BOS, EOS or padding tokens, and without truncation."""

    def __init__(self, source: TokenizerFile):
        self._memo = _Encoded.of(pa.array([], pa.large_string()), [])
        if source.suffix == ".json":
            self._load_json(source.content)
        else:
            self._load_sentencepiece(source.content)
        rules = in_any_script, at_line_ends, before_words
        self.cut_rule = next(filter(self._is_safe, rules), nowhere)

    def lengths(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
        """Return the number of tokens in each text."""
        token_counts = np.zeros(len(texts), np.int64)
        for segments, bounds in self._batches(texts, self.cut_rule, batch_bytes):
            distinct, indices = self._look_up(segments)
            token_counts += np.diff(
                lengths_to_offsets(np.diff(distinct.offsets)[indices])[bounds]
            )
        return token_counts

    def ids(
        self, texts: pa.Array, batch_bytes: int = BATCH_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the token count of each text."""
        chunks = [np.zeros(0, np.uint32)]
        token_counts = np.zeros(len(texts), np.int64)
        for segments, bounds in self._batches(texts, self.cut_rule, batch_bytes):
            distinct, indices = self._look_up(segments)
            ids, offsets = distinct.ids_of(indices)
            chunks.append(ids)
            token_counts += np.diff(offsets[bounds])
        return np.concatenate(chunks), token_counts

    def _load_json(self, content: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._lead = ""
        self._encode = lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _load_sentencepiece(self, content: bytes) -> None:
        """Load a SentencePiece model, compensating for the space it prepends to its input.

        Every text is prefixed with a space, and a segment's leading space is stripped before
        encoding. For segments without one, the first token id (the prepended space) is dropped.
        """
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.vocabulary_size = tokenizer.vocab_size()
        self._special = []
        self._lead = " "

        def encode(texts: list[str]) -> list[list[int]]:
            encoded = tokenizer.encode(
                [text.removeprefix(" ") for text in texts], num_threads=1
            )
            return [
                ids if text.startswith(" ") else ids[1:]
                for text, ids in zip(texts, encoded)
            ]

        self._encode = encode

    def _is_safe(self, rule: Callable) -> bool:
        """Check that splitting by ``rule`` preserves the token ids of an edge-case probe text."""
        cases = chain(
            product(_PROBE_STRINGS, repeat=3),
            product(_PROBE_STRINGS, self._special, _PROBE_STRINGS),
        )
        probe_text = "".join(chain.from_iterable(cases))
        batches = self._batches(pa.array([probe_text]), rule, BATCH_BYTES)
        segments = [segment for batch, _ in batches for segment in batch.to_pylist()]
        (expected_ids,) = self._encode([self._lead + probe_text])
        return list(chain.from_iterable(self._encode(segments))) == expected_ids

    def _batches(
        self, texts: pa.Array, rule: Callable, batch_bytes: int
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield segment batches of about ``batch_bytes``, with each text's bounds in the batch."""
        if self._lead:
            texts = pc.binary_replace_slice(texts, 0, 0, self._lead)
        offsets, data = get_string_buffers(texts)
        last_split = 0
        for start in range(1, len(data) + 1, batch_bytes):
            end = max(start, min(start + batch_bytes, len(data) - 1))
            is_split = np.zeros(min(batch_bytes, len(data)), bool)
            is_split[
                rule(
                    data[start - 1 : end - 1],
                    data[start:end],
                    data[start + 1 : end + 1],
                )
            ] = True
            # Rules use a one-byte lookahead, which is not valid at the last byte of a text.
            is_split[_filter_in_bounds(offsets - 1 - start, len(is_split))] = False
            is_split[_filter_in_bounds(offsets - start, len(is_split))] = True
            splits = np.concatenate([[last_split], start + np.flatnonzero(is_split)])
            if len(splits) > 1:
                yield strings_from_buffers(splits, data), splits[:-1].searchsorted(
                    offsets
                )
                last_split = splits[-1]

    def _look_up(self, segments: pa.Array) -> tuple[_Encoded, np.ndarray]:
        """Return the distinct segments, encoded on a cache miss, and each input's index in them."""
        dict_array = segments.dictionary_encode()
        positions = (
            pc.index_in(self._memo.segments, dict_array.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_hits = np.flatnonzero(positions >= 0)
        indices = np.full(len(dict_array.dictionary), -1)
        indices[positions[cache_hits]] = np.arange(len(cache_hits))
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = np.arange(len(cache_hits), len(indices))

        uncached = dict_array.dictionary.take(cache_misses)
        chunks = batched(uncached.to_numpy(zero_copy_only=False), _SEGMENTS_PER_CALL)
        uncached = _Encoded.of(
            uncached, [ids for chunk in chunks for ids in self._encode(list(chunk))]
        )
        if len(self._memo.segments) < MAX_CACHED_SEGMENTS:
            is_short = (
                pc.binary_length(uncached.segments).to_numpy()
                <= MAX_CACHED_SEGMENT_BYTES
            )
            self._memo += uncached.take(np.flatnonzero(is_short))
        return (
            self._memo.take(cache_hits) + uncached,
            indices[dict_array.indices.to_numpy()],
        )


@lru_cache(maxsize=1)
def encoder_for(source: TokenizerFile) -> Encoder:
    """Return the per-process encoder, so that its segment cache is reused across tasks."""
    return Encoder(source)


def _filter_in_bounds(positions: np.ndarray, size: int) -> np.ndarray:
    return positions[(positions >= 0) & (positions < size)]
