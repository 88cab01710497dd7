"""Exact, vectorised BPE merging for batches of words."""

import heapq

import numpy as np

from tapelens.llm import batches

_NO_RANK = 2**31 - 1
_LONG_WORD_THRESHOLD = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """The ranked merge rules of a vocabulary, as rows of left id, right id and merged id.

    Follows standard BPE: repeatedly merge the pair with the lowest rank, leftmost first.
    """

    def __init__(self, merges: np.ndarray) -> None:
        merges = merges.astype(np.int64).reshape(-1, 3)
        self._merged = merges[:, 2]
        # Open-addressing hash table from pair to rank (load factor <= 1/8) that NumPy can probe.
        self._bits = len(merges).bit_length() + 3
        self._pairs = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int64)
        pairs = merges[:, 0] << 32 | merges[:, 1]
        while (self._pairs[slots := self._slots(pairs)] != pairs).any():
            self._pairs[slots] = pairs
        self._ranks[slots] = np.arange(len(merges))

    def merge(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to words given as concatenated ids, and return the new ids and lengths."""
        ids = ids.astype(np.int64)
        offsets = batches.lengths_to_offsets(lengths)
        for word_index in np.flatnonzero(lengths > _LONG_WORD_THRESHOLD):
            self._merge_long(ids[offsets[word_index] : offsets[word_index + 1]])
        word_index = np.repeat(np.arange(len(lengths)), lengths)
        short_word_positions = np.flatnonzero(
            lengths[word_index] <= _LONG_WORD_THRESHOLD
        )
        self._merge_in_step(ids, short_word_positions, word_index[short_word_positions])
        return ids[ids >= 0], np.bincount(word_index[ids >= 0], minlength=len(lengths))

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        """Find each pair's slot by linear probing, or the first empty slot if it is absent."""
        slots = (
            pairs.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)
        stored_pairs = self._pairs[slots]
        collisions = np.flatnonzero((stored_pairs != pairs) & (stored_pairs >= 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._pairs)
            stored_pairs = self._pairs[slots[collisions]]
            collisions = collisions[
                (stored_pairs != pairs[collisions]) & (stored_pairs >= 0)
            ]
        return slots

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._slots(left << 32 | right)]

    def _merge_in_step(
        self, ids: np.ndarray, positions: np.ndarray, word_index: np.ndarray
    ) -> None:
        """Merge in place, one pair per unfinished word per iteration. Consumed ids become -1."""
        while len(positions):
            symbols = ids[positions]
            starts = np.flatnonzero(batches.run_start_mask(word_index))
            ranks = self._rank(symbols, np.roll(symbols, -1))
            ranks[starts - 1] = _NO_RANK
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(positions)), starts)
            has_merge = best >> 32 != _NO_RANK
            left = best[has_merge] & 0xFFFFFFFF
            ids[positions[left]], ids[positions[left + 1]] = (
                self._merged[ranks[left]],
                -1,
            )
            is_active = np.repeat(has_merge, np.diff(starts, append=len(positions)))
            is_active[left + 1] = False
            positions = positions[is_active]
            word_index = word_index[is_active]

    def _merge_long(self, ids: np.ndarray) -> None:
        """Merge one long word in place with a heap, as ``_merge_in_step`` would be quadratic."""
        size = len(ids)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [*self._rank(ids[:-1], ids[1:]).tolist(), _NO_RANK]
        heap = sorted((rank, left) for left, rank in enumerate(ranks))
        rank_cache: dict[tuple[int, int], int] = {}
        while heap[0][0] != _NO_RANK:
            rank, left = heapq.heappop(heap)
            if ranks[left] != rank:
                continue
            right = next_pos[left]
            ids[left], ids[right] = self._merged[rank], -1
            ranks[left] = ranks[right] = _NO_RANK
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pair_start in (prev_pos[left], left):
                if pair_start >= 0 and next_pos[pair_start] < size:
                    pair = ids.item(pair_start), ids.item(next_pos[pair_start])
                    if pair not in rank_cache:
                        rank_cache[pair] = self._rank(*np.array(pair)[:, None]).item()
                    ranks[pair_start] = rank_cache[pair]
                    heapq.heappush(heap, (ranks[pair_start], pair_start))
