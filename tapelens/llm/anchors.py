"""Winnowing fingerprints (anchors) that co-locate identical substrings without comparing them.

A window is any ``width`` consecutive bytes of a text. Its anchor is the minimum hash of its
substrings of ``anchor_width`` bytes, so equal windows have equal anchors (Schleimer et al., 2003).
Adjacent windows usually share an anchor and are grouped into a run.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tapelens.llm import batches

_BLOCK = 1 << 15
_POSITION_BITS = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class AnchorRuns:
    """Ordered runs covering every window in a batch of texts.

    ``start`` is the offset of the run's first window. ``occurrences`` is 1 if all its windows take
    their anchor from the same substring occurrence and no other run uses that occurrence.
    Otherwise it is 2, meaning that there may be duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def find_runs(texts: pa.Array, width: int, anchor_width: int) -> AnchorRuns:
    """Split each text into runs of at most ``2 * width`` windows, independently of other texts."""
    data, offsets = batches.flat(texts)
    last_windows = offsets[1:] - width
    text_starts = offsets[:-1][last_windows >= offsets[:-1]]
    blocks = [
        _find_anchor_changes(data, block_start, text_starts, width, anchor_width)
        for block_start in range(0, len(data) - width + 1, _BLOCK)
    ]
    window_pos, anchor_pos, anchor = np.hstack([np.empty((3, 0), np.int64), *blocks])
    text_idx = np.searchsorted(offsets, window_pos, "right") - 1
    start = window_pos - offsets[text_idx]
    changes = np.flatnonzero(
        (window_pos <= last_windows[text_idx])
        & (batches.run_start_mask(anchor_pos) | (start == 0))
    )
    text_idx = text_idx[changes]
    anchor = anchor[changes]
    start = start[changes]

    # In periodic text, the anchor position changes repeatedly while its hash stays the same.
    is_new_anchor = batches.run_start_mask(anchor) | batches.run_start_mask(text_idx)
    run_starts = np.flatnonzero(is_new_anchor | batches.run_start_mask(start // width))
    occurrences = np.where(
        (is_new_anchor & np.append(is_new_anchor[1:], True))[run_starts], 1, 2
    )
    text_idx = text_idx[run_starts]
    anchor = anchor[run_starts]
    start = start[run_starts]

    is_last = np.roll(batches.run_start_mask(text_idx), -1)
    end = np.where(is_last, np.diff(offsets)[text_idx] - width + 1, np.roll(start, -1))
    return AnchorRuns(text_idx, start, end - start, anchor, occurrences)


def _find_anchor_changes(
    data: np.ndarray,
    offset: int,
    text_starts: np.ndarray,
    width: int,
    anchor_width: int,
) -> np.ndarray:
    """Find the windows in one block where the anchor position changes or a text starts.

    Returns:
        An array with three rows: window positions, anchor positions and anchor hashes.
    """
    hashes = _hash_substrings(data[offset : offset + _BLOCK + width - 1], anchor_width)
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(len(hashes))
    for step in _doubling_steps(1, width - anchor_width + 1):
        minima = np.minimum(minima[:-step], minima[step:])
    mask = batches.run_start_mask(minima)
    mask[
        text_starts[
            slice(*np.searchsorted(text_starts, [offset, offset + len(minima)]))
        ]
        - offset
    ] = True
    window_pos = np.flatnonzero(mask)
    anchor_pos = minima[window_pos] & (1 << _POSITION_BITS) - 1
    return np.stack([offset + window_pos, offset + anchor_pos, hashes[anchor_pos]])


def _hash_substrings(data: np.ndarray, size: int) -> np.ndarray:
    word_size = 8 if size >= 8 else 1
    hashes = (
        np.ndarray(len(data) - word_size + 1, f"<u{word_size}", data, strides=1)
        * _HASH_MULTIPLIER
    )
    for step in _doubling_steps(word_size, size):
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
    return hashes.view(np.int64)


def _doubling_steps(span: int, wanted: int) -> list[int]:
    """Return the shifts that widen a rolling aggregate from ``span`` to ``wanted`` elements."""
    steps = []
    while span < wanted:
        steps.append(min(span, wanted - span))
        span += steps[-1]
    return steps
