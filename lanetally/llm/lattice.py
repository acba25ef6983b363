"""Segmentation lattices over a fixed subword vocabulary, with forward-backward inference."""

from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from lanetally.llm.encoding import TokenizerFile
from lanetally.llm.texts import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_positions,
    segment_sums,
    get_string_buffers,
)

# Long words, such as those in scripts without spaces, are processed in overlapping chunks.
CHUNK_BYTES = 512
OVERLAP_BYTES = 128
# This byte never occurs in UTF-8, so no piece can span it.
_SENTINEL_BYTE = 0xFF


class Vocabulary:
    """A byte trie of subword pieces, with single-byte fallbacks so any text can be segmented."""

    def __init__(self, pieces: set[bytes]):
        self.pieces = sorted(pieces | {bytes([byte]) for byte in range(_SENTINEL_BYTE)})
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        # Node 0 is the root; in the children table, 0 means "no child".
        self.children = np.zeros(
            (len(node_ids), 256), np.min_scalar_type(len(node_ids))
        )
        for prefix in prefixes[1:]:
            self.children[node_ids[prefix[:-1]], prefix[-1]] = node_ids[prefix]
        self.piece_at = np.full(len(node_ids), -1, np.int32)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = range(
            len(self.pieces)
        )


@lru_cache(maxsize=1)
def vocabulary_of(source: TokenizerFile) -> Vocabulary:
    """Load a SentencePiece model's regular pieces, lowercased, with a space marking word starts."""
    model = sentencepiece.SentencePieceProcessor(model_proto=source.content)
    regular_pieces = (
        model.id_to_piece(piece_id)
        for piece_id in range(model.vocab_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    )
    return Vocabulary(
        {piece.replace("▁", " ").lower().encode() for piece in regular_pieces}
    )


class _ArcGroup(NamedTuple):
    """Arcs of equal length that start at the same offset within their chunks."""

    starts: np.ndarray
    length: int
    pieces: np.ndarray


class Lattice:
    """A lattice over a batch of words: nodes are byte boundaries and arcs are piece occurrences.

    Long words are split into overlapping chunks that are processed in parallel. A word's
    probability is the product over its chunks divided by the product over the overlaps, so pieces
    at chunk boundaries still count. This is exact if each overlap has a position that no piece
    spans; otherwise the error decays exponentially with the overlap length.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        offsets, data = get_string_buffers(words)
        n_overlaps = np.maximum(np.diff(offsets) - OVERLAP_BYTES - 1, 0) // CHUNK_BYTES
        self._of_word = lengths_to_offsets(2 * n_overlaps + 1)
        word_ids = offsets_to_segment_ids(self._of_word)
        chunk_index, is_overlap = np.divmod(
            np.arange(len(word_ids)) - self._of_word[word_ids], 2
        )
        self._signs = (1 - 2 * is_overlap).astype(np.int8)
        chunk_starts = offsets[word_ids] + (chunk_index + is_overlap) * CHUNK_BYTES
        max_lengths = np.where(is_overlap, OVERLAP_BYTES, CHUNK_BYTES + OVERLAP_BYTES)
        lengths = np.minimum(max_lengths, offsets[word_ids + 1] - chunk_starts)

        chunk_offsets = lengths_to_offsets(lengths)
        data = np.insert(
            data[segment_positions(chunk_starts, lengths)],
            chunk_offsets[1:],
            _SENTINEL_BYTE,
        )
        self._places = chunk_offsets + np.arange(len(chunk_offsets))
        self._arcs: list[_ArcGroup] = []
        starts = self._places[:-1]
        while len(starts := starts[data[starts] != _SENTINEL_BYTE]):
            self._add_arcs(vocabulary, data, starts)
            starts = starts + 1

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model, marginalized over all segmentations.

        ``log_probabilities`` has a row per piece and a column per model.
        """
        chunk_log_likelihoods = self._forward(log_probabilities)[self._places[1:] - 1]
        return segment_sums(chunk_log_likelihoods * self._signs[:, None], self._of_word)

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model, over all word segmentations."""
        forward = self._forward(log_probabilities)
        ends = self._places[1:] - 1
        backward = np.full_like(forward, -np.inf)
        backward[ends] = (
            np.log(word_counts)[offsets_to_segment_ids(self._of_word)] - forward[ends]
        )
        expected_counts = np.zeros(len(log_probabilities))
        signs = self._signs[offsets_to_segment_ids(self._places)]
        for starts, length, pieces in reversed(self._arcs):
            suffix_scores = log_probabilities[pieces] + backward[starts + length]
            backward[starts] = np.logaddexp(backward[starts], suffix_scores)
            np.add.at(
                expected_counts,
                pieces,
                signs[starts] * np.exp(forward[starts] + suffix_scores),
            )
        return expected_counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Run the forward algorithm, returning the log probability of reaching each node."""
        shape = self._places[-1], *log_probabilities.shape[1:]
        log_alpha = np.full(shape, -np.inf, log_probabilities.dtype)
        log_alpha[self._places[:-1]] = 0
        for starts, length, pieces in self._arcs:
            path_scores = log_alpha.take(starts, axis=0) + log_probabilities.take(
                pieces, axis=0
            )
            log_alpha[starts + length] = _log_add_exp(
                log_alpha.take(starts + length, axis=0), path_scores
            )
        return log_alpha

    def _add_arcs(
        self, vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray
    ) -> None:
        nodes = np.zeros(len(starts), np.int64)
        for length in count(1):
            nodes = vocabulary.children[nodes, data[starts + length - 1]]
            active = np.flatnonzero(nodes)
            if len(active) == 0:
                return
            starts, nodes = starts[active], nodes[active]
            pieces = vocabulary.piece_at[nodes]
            matches = np.flatnonzero(pieces >= 0)
            self._arcs.append(_ArcGroup(starts[matches], length, pieces[matches]))


def _log_add_exp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` using vectorized ufuncs, which it lacks. ``b`` must be finite."""
    return np.maximum(a, b) + np.log(1 + np.exp(-np.minimum(np.abs(a - b), 60)))
