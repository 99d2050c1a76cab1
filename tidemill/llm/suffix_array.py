"""Suffix and longest common prefix (LCP) arrays for one shard, a few hundred kilobytes of concatenated strings."""

from __future__ import annotations

import numpy as np

# Two ranks and a position must fit in a single 64-bit sort key.
MAX_SYMBOLS = (1 << 21) - 1

_LANE_LENGTH = 128


class SuffixArray:
    """A generalized suffix array over the byte strings ``data[offsets[i]:offsets[i + 1]]``.

    Each string has its own terminator, so comparisons never cross string boundaries. Positions include the terminators:
    string ``i`` begins at ``starts[i]``, and ``room`` is the number of bytes remaining in the string at each position.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
        if len(symbols) > MAX_SYMBOLS:
            raise ValueError(
                f"a shard holds at most {MAX_SYMBOLS} bytes and terminators"
            )
        self.starts = offsets + np.arange(len(offsets))
        self.bytes = (symbols - 1).astype(np.uint8)
        self.room = np.repeat(self.starts[1:] - 1, np.diff(self.starts)) - np.arange(
            len(symbols)
        )
        self.order = _larsson_sadakane(symbols)

    def common_prefixes(self, limit: int) -> np.ndarray:
        """Return the LCP length in bytes of each suffix in ``order`` and its predecessor, capped at ``limit``.

        Uses Kasai's algorithm: in text order the LCP shrinks by at most one byte per step, so each comparison resumes
        where the last one stopped. The text is split into lanes processed in lockstep, comparing eight bytes at a time.
        """
        num_suffixes = len(self.order)
        padded_size = -(-num_suffixes // _LANE_LENGTH) * _LANE_LENGTH
        predecessors, max_lcp = np.zeros(padded_size, np.int64), np.zeros(
            padded_size, np.int64
        )
        predecessors[self.order[1:]] = self.order[:-1]
        max_lcp[:num_suffixes] = np.minimum(
            np.minimum(self.room, self.room[predecessors[:num_suffixes]]), limit
        )
        words = np.ndarray(
            num_suffixes, "<u8", np.append(self.bytes, np.zeros(8, np.uint8)), strides=1
        ).copy()
        predecessors, max_lcp = (
            array.reshape(-1, _LANE_LENGTH).T.copy()
            for array in (predecessors, max_lcp)
        )
        lcp = np.empty_like(max_lcp)
        matched = np.zeros(max_lcp.shape[1], np.int64)
        for step, (lane_predecessors, lane_limits) in enumerate(
            zip(predecessors, max_lcp)
        ):
            active_lanes = np.flatnonzero(matched < lane_limits)
            while len(active_lanes):
                lengths = matched[active_lanes]
                diff_bits = (
                    words[active_lanes * _LANE_LENGTH + step + lengths]
                    ^ words[lane_predecessors[active_lanes] + lengths]
                )
                lengths += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
                matched[active_lanes] = lengths
                active_lanes = active_lanes[
                    (diff_bits == 0) & (lengths < lane_limits[active_lanes])
                ]
            lcp[step] = np.minimum(matched, lane_limits)
            matched = np.maximum(lcp[step] - 1, 0)
        return lcp.T.ravel()[self.order]


def _larsson_sadakane(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each pass refines only the groups that still contain multiple suffixes."""
    bits = len(symbols).bit_length()
    prefixes, depth, is_terminated = _pack_prefixes(symbols, 63 - bits)
    indices = np.arange(len(symbols))
    keys = np.sort(prefixes << bits | indices)
    suffixes = keys & (1 << bits) - 1
    order = suffixes.copy()
    ranks = np.empty(len(symbols), np.int32)
    is_group_start = (np.diff(keys >> bits, prepend=-1) != 0) | is_terminated[suffixes]
    while True:
        groups = np.maximum.accumulate(indices * is_group_start)
        ranks[suffixes] = groups
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        if not len(unsorted):
            return order
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        # Use a stable (merge) sort to take advantage of the groups already being in order.
        keys = np.sort(
            (groups[unsorted] << bits | ranks[suffixes + depth]) << bits | suffixes,
            kind="stable",
        )
        suffixes = keys & (1 << bits) - 1
        order[indices] = suffixes
        is_group_start = np.diff(keys >> bits, prepend=-1) != 0
        depth *= 2


def _pack_prefixes(
    symbols: np.ndarray, bits: int
) -> tuple[np.ndarray, int, np.ndarray]:
    """Pack as many leading symbols of each suffix as fit in ``bits``.

    Return the packed prefixes, the number of symbols per prefix, and a mask of the prefixes that reach a terminator.
    """
    codes = np.cumsum(np.bincount(symbols) > 0) - 1
    code_bits = max(int(codes[-1]).bit_length(), 1)
    depth = bits // code_bits
    encoded = np.append(codes.astype(np.uint16)[symbols], np.zeros(depth, np.uint16))
    prefixes = np.zeros(len(symbols), np.int64)
    is_active = np.ones(len(symbols), bool)
    for offset in range(depth):
        next_codes = encoded[offset : offset + len(symbols)] * is_active
        prefixes <<= code_bits
        prefixes |= next_codes
        is_active = next_codes != 0
    return prefixes, depth, ~is_active
