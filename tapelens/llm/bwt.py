"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge by interleave refinement.

A BWT has one row per suffix, in sorted order, and stores the symbol preceding each suffix. Every
string has its own end marker, and the markers sort first, in the order of their strings.

Merging follows Holt and McMillan (2014) and Egidi and Manzini (2017). It never compares suffixes:
each pass is a stable partition by one byte and sorts the shards' rows by one more symbol. The pass
that first separates two adjacent rows gives the length of their longest common prefix (LCP).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tapelens.llm.batches import run_start_mask, expand_segments, lengths_to_offsets

END = 0

# In the first passes over text nearly every block splits, so it is cheaper to process all rows.
_WHOLE_PASSES = 7


@dataclass(frozen=True)
class Interleave:
    """The merged order of BWT rows, which are numbered consecutively across shards.

    ``common_prefix`` is the LCP of each merged row with the previous one, capped at the merge
    depth. ``longer`` is the LF mapping, from a row to that of the suffix starting one symbol
    earlier. ``end_rows`` holds the rows of the end markers, in string order.
    """

    rows: np.ndarray
    common_prefix: np.ndarray
    longer: np.ndarray
    end_rows: np.ndarray

    def locate(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each merged row's string index and offset by traversing all strings backwards."""
        longest_first = np.argsort(-lengths, kind="stable")
        row = self.end_rows[longest_first]
        location = longest_first << 32 | lengths[longest_first]
        location_by_row = np.empty(len(self.rows), np.int64)
        for n_active in np.cumsum(np.bincount(lengths)[::-1])[::-1].tolist():
            row = row[:n_active]
            location = location[:n_active]
            location_by_row[row] = location
            row = self.longer.take(row)
            location = location - 1
        locations = location_by_row.take(self.rows)
        return locations >> 32, locations & 0xFFFFFFFF


def transform(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the BWT of one shard, given as concatenated UTF-8 strings in ``data``.

    Symbols are byte values plus one, reserving 0 for the end marker. UTF-8 never uses 0xFE or 0xFF.
    """
    text = np.insert(np.minimum(data, 254) + 1, offsets[1:], END)
    return text[_build_suffix_array(text) - 1]


def merge(shards: Sequence[np.ndarray], depth: int) -> Interleave:
    """Interleave the rows of several BWTs so that they are sorted by their first ``depth`` symbols.

    Rows with the same prefix so far form a block, whose id is its end offset. A block can split
    only if the block of its tails (its suffixes minus their first symbol) split in the previous
    pass, and the last sub-block keeps the id. Later passes process only the rows whose block id
    changed, so a long repeat costs no more than a short one.
    """
    symbols = np.concatenate(shards)
    shard_offsets = lengths_to_offsets([len(shard) for shard in shards])
    lf_mapping = np.empty(len(symbols), np.intp)
    for offset, shard in zip(shard_offsets, shards):
        lf_mapping[offset + np.argsort(shard, kind="stable")] = np.arange(
            offset, offset + len(shard)
        )
    shard_index, string_index = expand_segments(
        [np.count_nonzero(shard == END) for shard in shards]
    )
    end_rows = shard_offsets[shard_index] + string_index
    # Pack each row's LF mapping and symbol into one small integer so one lookup fetches both.
    steps = (lf_mapping << 8 | symbols).astype(np.min_scalar_type(len(symbols) << 8))

    passes = min(depth, _WHOLE_PASSES)
    rows, common_prefix = _refine_all(steps, end_rows, passes)
    starts = np.flatnonzero(common_prefix < passes)
    ends = np.append(starts[1:], len(rows))
    block = ends.repeat(ends - starts)
    block_by_row = np.empty(len(rows), np.int32)
    block_starts = np.empty(len(rows) + 1, np.int32)
    block_by_row[rows], block_starts[ends] = block, starts
    changed = np.flatnonzero(np.append(common_prefix == passes - 1, False).take(block))
    rows = rows.take(changed)
    block = block.take(changed)
    common_prefix = common_prefix + (common_prefix == passes) * np.int32(depth - passes)

    for prefix_length in range(passes, depth):
        if not len(rows):
            break
        rows, tail_block, _ = _extend_suffixes(steps, rows, block)
        rows, block = _split(rows, block_by_row.take(rows), tail_block, block_starts)
        block_by_row[rows], common_prefix[block] = block, prefix_length
    merged_rows = _stable_argsort(
        block_by_row.astype(np.int64), len(symbols).bit_length()
    )
    return Interleave(merged_rows, common_prefix, lf_mapping, end_rows)


def _extend_suffixes(
    steps: np.ndarray, rows: np.ndarray, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply one LF step and return the new rows, sorted, with tail blocks and first symbols."""
    step = steps.take(rows)
    prev_symbols = step.astype(np.uint8)
    order = np.argsort(prev_symbols, kind="stable")[
        np.count_nonzero(prev_symbols == END) :
    ]
    step = step.take(order)
    return (step >> 8).astype(np.intp), block.take(order), step.astype(np.uint8)


def _refine_all(
    steps: np.ndarray, end_rows: np.ndarray, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all rows by their first ``passes`` symbols and return them with their LCP array."""
    rows = np.arange(len(steps))
    block = np.zeros(len(steps), np.int32)
    is_block_start = np.ones(len(steps), bool)
    common_prefix = np.zeros(len(steps), np.uint8)
    for _ in range(passes):
        rows, tail_block, symbol = _extend_suffixes(steps, rows, block)
        rows = np.concatenate([end_rows, rows])
        is_block_start[len(end_rows) :] = run_start_mask(symbol) | run_start_mask(
            tail_block
        )
        common_prefix += ~is_block_start
        block = np.cumsum(is_block_start, dtype=np.int32)
    return rows, common_prefix


def _split(
    rows: np.ndarray,
    block: np.ndarray,
    tail_block: np.ndarray,
    block_starts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted rows off the front of their blocks, into one sub-block per tail block.

    Updates ``block_starts`` in place and returns the rows that changed block, with their new ids.
    """
    is_block_start = run_start_mask(block)
    run_starts = np.flatnonzero(is_block_start | run_start_mask(tail_block))
    sizes = np.append(run_starts[1:], len(rows)) - run_starts
    block = block.take(run_starts).astype(np.intp)
    start = (
        block_starts.take(block)
        + run_starts
        - np.maximum.accumulate(run_starts * is_block_start.take(run_starts))
    )
    end = start + sizes
    # The rest of a block starts after its last sub-block, unless that sub-block ends the block.
    block_starts[block] = end
    block_starts[end] = start
    new_block = np.where(end == block, 0, end).repeat(sizes)
    changed = np.flatnonzero(new_block > 0)
    return rows.take(changed), new_block.take(changed)


def _stable_argsort(keys: np.ndarray, key_bits: int) -> np.ndarray:
    """Return a stable ``argsort``. Sorting keys packed with their index is several times faster."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling from five symbols, re-sorting only tied suffixes."""
    padded = np.append(text, np.zeros(7, np.uint8))
    keys = (np.ndarray(len(text), ">u8", padded, strides=1) >> 24).view(np.int64)
    ends = np.flatnonzero(text == END)
    for distance in range(5):
        keys[ends[ends >= distance] - distance] &= -1 << 8 * (5 - distance)
    suffix_array = suffixes = _stable_argsort(keys, 40)
    # Suffixes that have reached their end markers stay in string order.
    is_group_start = run_start_mask(keys := keys.take(suffix_array)) | (
        keys & 0xFF == END
    )

    rank = np.empty(len(text), np.int64)
    slots = np.arange(len(text))
    rank_bits = len(text).bit_length()
    prefix_length = 5
    while len(tied := np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))):
        rank[suffixes] = group = np.maximum.accumulate(slots * is_group_start)
        slots = slots.take(tied)
        suffixes = suffixes.take(tied)
        keys = group.take(tied) << rank_bits | rank.take(suffixes + prefix_length)
        key_order = _stable_argsort(keys, 2 * rank_bits)
        suffix_array[slots] = suffixes = suffixes.take(key_order)
        is_group_start = run_start_mask(keys.take(key_order))
        prefix_length = 2 * prefix_length
    return suffix_array
