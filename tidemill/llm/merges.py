"""BPE merge rules expressed as a compatibility check on adjacent pieces, for use in a left-to-right search.

BPE starts from characters and repeatedly merges the adjacent pair that forms the best-ranked piece, breaking ties by
leftmost position. The first merge to cross the boundary between two pieces would also cross it if they were encoded in
isolation. So a segmentation matches the BPE output if and only if every adjacent pair, encoded in isolation, gives
those same two pieces.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise

# The successive symbols at one end of a piece, each with the maximum merge rank applied until that symbol is merged.
Edge = list[tuple[str, float]]

_PAIR_CACHE_SIZE = 1 << 19


class MergeOrder:
    """Checks whether two pieces can be adjacent in BPE output, given the merge ranks. Lower ranks are merged first."""

    def __init__(
        self, ranks: Mapping[str, float], remembered_pairs: int = _PAIR_CACHE_SIZE
    ) -> None:
        self._ranks, self._limit = ranks, remembered_pairs
        self._forget()

    def allows(self, prev_piece: str, piece: str) -> bool:
        """Return whether BPE can emit ``piece`` directly after ``prev_piece``, which is empty at the start of a text."""
        cache = self._answers.get(prev_piece)
        if cache is None:
            cache = self._answers[prev_piece] = {}
        is_allowed = cache.get(piece)
        if is_allowed is None:
            is_allowed = cache[piece] = self._stay_apart(prev_piece, piece)
            self._remembered += 1
            if self._remembered > self._limit:
                self._forget()
        return is_allowed

    def _forget(self) -> None:
        self._answers: dict[str, dict[str, bool]] = {}
        self._edges: dict[str, tuple[Edge, Edge]] = {}
        self._remembered = 0

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Replay the merges of both pieces in order, and check that no merge across their boundary takes priority."""
        heads = (self._edges.get(piece) or self._grow(piece))[0]
        if not heads or not prev_piece:
            return bool(heads)
        tails = iter((self._edges.get(prev_piece) or self._grow(prev_piece))[1])
        heads = iter(heads)
        (tail, tail_max_rank), (head, head_max_rank) = next(tails), next(heads)
        while True:
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < tail_max_rank and boundary_rank <= head_max_rank:
                return False
            if head_max_rank < tail_max_rank:
                head, head_max_rank = next(heads)
            elif tail_max_rank < math.inf:
                tail, tail_max_rank = next(tails)
            else:
                return True

    def _grow(self, piece: str) -> tuple[Edge, Edge]:
        """Compute and cache the left and right edges of ``piece``. Both are empty if BPE merges cannot produce it."""
        symbols = list(piece)
        edges = ([], [])
        max_ranks = [-math.inf, -math.inf]
        while len(symbols) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(symbols)
            ]
            merge_index = ranks.index(rank := min(ranks))
            if rank == math.inf:
                return self._edges.setdefault(piece, ([], []))
            for side, edge_index in ((0, 0), (-1, len(ranks) - 1)):
                max_ranks[side] = max(max_ranks[side], rank)
                if merge_index == edge_index:
                    edges[side].append((symbols[side], max_ranks[side]))
                    max_ranks[side] = -math.inf
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return self._edges.setdefault(
            piece, ([*edges[0], (piece, math.inf)], [*edges[1], (piece, math.inf)])
        )
