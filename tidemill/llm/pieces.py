"""Encode text to SentencePiece token ids with a streaming Viterbi search, and decode it losslessly.

The ``sentencepiece`` package is only used to load the vocabulary; the search produces the ids that the model defines.
For a unigram model, that is the segmentation with the highest total score. For a BPE model, a transition between two
pieces has zero cost if the merge rules allow it and is forbidden otherwise, so the only valid path is the one that
applying the merges would produce.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemill.llm.batches import (
    ColumnBatch,
    append_columns,
    to_binary_array,
    flatten_with_offsets,
    to_list_array,
    iter_slices,
)
from tidemill.llm.merges import MergeOrder

_SPACE_MARKER = "▁"
# Scores are quantized to integer multiples of this unit so that equivalent paths tie exactly.
_SCORE_UNIT = 2.0**-20
# Penalty for an out-of-vocabulary character, relative to the lowest-scoring piece, as in SentencePiece.
_FALLBACK_PENALTY = 10.0
_SLICE_BYTES = 8 << 20
_MAX_RESUME_LENGTH = 32


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer vocabulary: each piece's (id, score), the 256 byte-fallback ids, and the bytes each id decodes to.

    If ``by_merges`` is true, the scores are BPE merge priorities rather than log probabilities.
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    surfaces: tuple[bytes, ...]
    leading_space: bool
    by_merges: bool = False

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a lossless model. Raises ``ValueError`` unless it has byte fallback and round-trips text unchanged."""
        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        tokens = [
            model.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
            for token_id in range(len(model))
        ]
        byte_ids = {
            int(token[3:5], 16): token_id
            for token_id, token in enumerate(tokens)
            if model.is_byte(token_id)
        }
        probe_text = " ﬁ  Á\t\n"
        if len(byte_ids) < 256 or model.decode(model.encode(probe_text)) != probe_text:
            raise ValueError(f"{path} cannot represent every text exactly")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        scores = {
            token_id: model.get_score(token_id)
            for token_id in range(len(tokens))
            if not any(check(token_id) for check in special_checks)
        }
        surfaces = {token_id: tokens[token_id].encode() for token_id in scores}
        surfaces |= {token_id: bytes([byte]) for byte, token_id in byte_ids.items()}
        return cls(
            pieces={
                tokens[token_id]: (token_id, score)
                for token_id, score in scores.items()
            },
            byte_ids=tuple(byte_ids[byte] for byte in range(256)),
            surfaces=tuple(
                surfaces.get(token_id, b"") for token_id in range(len(tokens))
            ),
            leading_space=model.normalize("a") != "a",
            by_merges=not _is_unigram(model),
        )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its support for n-best encoding, since the package does not expose the model type."""
    try:
        return bool(model.nbest_encode_as_ids("a", nbest_size=2))
    except RuntimeError:
        return False


class StreamingViterbi:
    """Incremental Viterbi search for the best segmentation, buffering only the boundaries that are not yet final.

    Each buffered boundary stores a backpointer (the length and ids of the best last piece) and the active partial
    matches, which started at most one maximum piece length earlier. Every future path passes through one of those start
    positions. Once their backpointers converge on one boundary, the ids before it are final and move to ``committed``.
    Convergence is checked whenever the buffer fills. Ties go to the path with the shortest last piece. With BPE, only
    one path reaches each boundary, so its last piece is the only state the next transition needs.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._byte_ids = vocabulary.byte_ids
        self._window = max(map(len, vocabulary.pieces))
        self._characters = {piece for piece in vocabulary.pieces if len(piece) == 1}
        costs = {piece: -score for piece, (_, score) in vocabulary.pieces.items()}
        self._merges, scale = (
            (MergeOrder(costs), 0) if vocabulary.by_merges else (None, 1 / _SCORE_UNIT)
        )
        self._fallback_score = -round((max(costs.values()) + _FALLBACK_PENALTY) * scale)
        self._trie: dict[str, list] = {}
        for piece, (token_id, score) in vocabulary.pieces.items():
            children = self._trie
            for length, char in enumerate(piece, 1):
                node = children.setdefault(char, [{}, length, -math.inf, (), ""])
                children = node[0]
            node[2:] = float(round(score * scale)), (token_id,), piece
        self.committed: list[int] = []
        self.restart()

    @property
    def held(self) -> int:
        """The number of buffered characters whose ids are not yet final."""
        return len(self._boundaries) - 1

    def restart(self, prefix_length: int = 0) -> int:
        """Start a new text that shares its first ``prefix_length`` characters with the previous one.

        Returns the number of leading characters that were reused and must not be passed to :meth:`feed` again.
        """
        if prefix_length and not self.committed:
            del self._boundaries[prefix_length + 1 :]
            return prefix_length
        self._boundaries, self._full, self.committed = (
            [(0, (), [(self._trie, 0.0, 0, "")])],
            2 * self._window,
            [],
        )
        return 0

    def feed(self, text: str) -> None:
        boundaries = self._boundaries
        trie = self._trie
        known_chars = self._characters
        active = boundaries[-1][2]
        is_allowed = self._merges and self._merges.allows
        for char in text:
            best_score = -math.inf
            best_piece = char
            next_active = [None]
            if char not in known_chars:
                _, start_score, _, prev_piece = active[0]
                if not is_allowed or is_allowed(prev_piece, char):
                    best_score = start_score + self._fallback_score
                    best_ids = [self._byte_ids[byte] for byte in char.encode()][::-1]
            for children, start_score, _, prev_piece in active:
                if char in children:
                    next_children, length, score, ids, piece = children[char]
                    if next_children:
                        next_active.append(
                            (next_children, start_score, length, prev_piece)
                        )
                    if start_score + score > best_score and (
                        not is_allowed or is_allowed(prev_piece, piece)
                    ):
                        best_score = start_score + score
                        best_piece = piece
                        best_ids = ids
            next_active[0] = trie, best_score, 0, best_piece
            boundaries.append((len(best_piece), best_ids, active := next_active))
            if len(boundaries) > self._full:
                self._commit()

    def result(self) -> list[int]:
        """Return the token ids of all input so far, assuming the text ends here."""
        return self.committed + self._trace(len(self._boundaries) - 1)

    def _commit(self) -> None:
        frontier = {self.held - length for _, _, length, _ in self._boundaries[-1][2]}
        while len(frontier) > 1:
            frontier.remove(latest := max(frontier))
            frontier.add(latest - self._boundaries[latest][0])
        common_ancestor = frontier.pop()
        self.committed += self._trace(common_ancestor)
        del self._boundaries[:common_ancestor]
        self._full = 2 * max(self._window, self.held)

    def _trace(self, boundary: int) -> list[int]:
        reversed_ids, boundaries = [], self._boundaries
        while boundary:
            length, ids, _ = boundaries[boundary]
            reversed_ids += ids
            boundary -= length
        return reversed_ids[::-1]


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    ids_column: str = "ids",
    decoded_column: str | None = None,
) -> DataFrame:
    """Add the token ids of each full text. Set ``decoded_column`` to also decode them for a same-pass round-trip check.

    Null text yields null, and empty text yields an empty array. Out-of-vocabulary characters fall back to byte tokens.
    Special and user-defined token strings are treated as plain text. So is the SentencePiece whitespace marker, which
    the package itself would convert to a space. Invalid UTF-8 is replaced with U+FFFD. Duplicate rows get identical
    ids, empty input returns no rows, and ``ids_column`` overwrites any existing column of that name.
    """
    viterbi = StreamingViterbi(vocabulary)
    decode = _make_decoder(vocabulary)
    leading_space = vocabulary.leading_space
    # If no piece crosses a word boundary, all paths converge between words, so each distinct word is encoded only once.
    split_on_words = not any(re.search("[^ ] ", piece) for piece in vocabulary.pieces)

    def encode(texts: pa.Array) -> ColumnBatch:
        data, offsets = flatten_with_offsets(texts)
        if leading_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + np.append(0, np.cumsum(non_empty))
        is_boundary = np.zeros(len(data) + 1, bool)
        if split_on_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_with_offsets(
            _encode_words(viterbi, words.dictionary.cast(pa.large_string())).take(
                words.indices
            )
        )
        id_lists = pc.if_else(
            texts.is_valid(),
            to_list_array(ids, id_offsets[np.searchsorted(word_offsets, offsets)]),
            None,
        )
        if not decoded_column:
            return {ids_column: id_lists}
        return {
            ids_column: id_lists,
            decoded_column: pa.concat_arrays(
                [decode(id_lists[row_slice]) for row_slice in iter_slices(id_lists)]
            ),
        }

    schema = f"`{ids_column}` array<int>" + (
        f", `{decoded_column}` string" if decoded_column else ""
    )
    return append_columns(
        docs, F.make_valid_utf8(F.col(text_column)), encode, schema, _SLICE_BYTES
    )


def _encode_words(viterbi: StreamingViterbi, words: pa.Array) -> pa.ListArray:
    """Encode words in sorted order, so each can reuse the search state of the prefix it shares with the previous one."""
    order = pc.sort_indices(words).to_numpy()
    ids, id_offsets, prefix = [], [0], ""
    for word in words.take(order).to_numpy(zero_copy_only=False):
        while not word.startswith(prefix):
            prefix = prefix[:-1]
        viterbi.feed(word[viterbi.restart(len(prefix)) :])
        ids += viterbi.result()
        id_offsets.append(len(ids))
        prefix = word[:_MAX_RESUME_LENGTH]
    inverse_order = np.empty(len(order), np.int64)
    inverse_order[order] = np.arange(len(order))
    return to_list_array(np.array(ids, np.int32), np.array(id_offsets)).take(
        inverse_order
    )


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Add the decoded text for each array of token ids. A null array yields null.

    Special, null and unknown ids are skipped. Invalid UTF-8 is replaced with U+FFFD. Empty input returns no rows, and
    ``text_column`` overwrites any existing column of that name.
    """
    decode = _make_decoder(vocabulary)
    return append_columns(
        df,
        F.col(ids_column),
        lambda ids: {text_column: decode(ids)},
        f"`{text_column}` string",
    )


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    surfaces = pa.array([*vocabulary.surfaces, b""], pa.large_binary())
    leading_space = vocabulary.leading_space

    def decode(id_lists: pa.Array) -> pa.Array:
        ids, id_offsets = flatten_with_offsets(id_lists)
        empty_id = len(surfaces) - 1
        data, offsets = flatten_with_offsets(
            surfaces.take(
                np.where((ids >= 0) & (ids < empty_id), ids, empty_id).astype(np.int64)
            )
        )
        texts = [
            text.decode(errors="replace")
            for text in to_binary_array(data, offsets[id_offsets]).to_pylist()
        ]
        texts = pa.array(
            [text.removeprefix(" " * leading_space) for text in texts], pa.string()
        )
        return pc.if_else(id_lists.is_valid(), texts, None)

    return decode
