"""Map words to token ids with a minimal acyclic finite-state transducer (Mihov and Maurel, 2001).

Words share prefixes as in a trie, and also share suffixes when their remaining ids are equal. Each
id is emitted on the earliest arc that determines it. The transducer is stored as flat arrays in one
file, so workers on the same host memory-map the same pages instead of each loading a copy.
"""

import mmap
from array import array
from collections.abc import Iterable
from dataclasses import dataclass, fields
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tapelens.llm import batches

# 0xFF never occurs in UTF-8, so using it as a word terminator avoids a final-state flag.
_END_OF_WORD = 0xFF
_DEAD_STATE = 0

Output = tuple[int, ...]


@dataclass(frozen=True)
class Transducer:
    """Array-backed transducer whose last state is the start state.

    ``labels`` holds a 256-bit bitmap per state marking the bytes that have an outgoing arc.
    ``first_arc`` holds the number of arcs before each 32-bit bitmap word, so an arc is located by
    popcount. Each arc leads to its entry in ``targets`` and emits its slice of ``outputs``.
    """

    labels: np.ndarray
    first_arc: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def from_buffer(cls, data: bytes | mmap.mmap) -> "Transducer":
        values = np.frombuffer(data, "<u4")
        sizes = values[: len(fields(cls))]
        return cls(*np.split(values[len(sizes) :], np.cumsum(sizes)[:-1]))

    @classmethod
    def map_file(cls, path: str) -> "Transducer":
        with open(path, "rb") as file:
            return cls.from_buffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    @property
    def state_count(self) -> int:
        return len(self.labels) // 8

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's ids as packed 32-bit integers, or null for an unknown word.

        Traversal is vectorized across all words and advances one byte per step.
        """
        data, offsets = batches.flat(words)
        symbols = np.insert(data, offsets[1:], _END_OF_WORD).astype(np.uint32)
        word_idx = np.arange(len(words))
        position = offsets[:-1] + word_idx
        state = np.full(len(words), self.state_count - 1, np.uint32)
        accepted = np.zeros(len(words), bool)
        output_words = [word_idx[:0]]
        output_arcs = [state[:0]]
        while len(word_idx):
            symbol = symbols[position]
            bitmap_idx = state * 8 + (symbol >> 5)
            bit = 1 << (symbol & 31)
            labels = self.labels[bitmap_idx]
            has_arc = np.flatnonzero(labels & bit)
            arc = (self.first_arc[bitmap_idx] + np.bitwise_count(labels & bit - 1))[
                has_arc
            ]
            word_idx = word_idx[has_arc]
            position = position[has_arc] + 1
            state = self.targets[arc]
            has_output = self.output_offsets[arc + 1] > self.output_offsets[arc]
            output_words.append(word_idx[has_output])
            output_arcs.append(arc[has_output])
            is_active = state != _DEAD_STATE
            accepted[word_idx[~is_active]] = True
            word_idx = word_idx[is_active]
            position = position[is_active]
            state = state[is_active]

        word_idx = np.concatenate(output_words)
        arc = np.concatenate(output_arcs)
        ids_by_arc = batches.binary_array(self.outputs, self.output_offsets)
        ids, arc_offsets = batches.flat(
            ids_by_arc.take(arc[np.argsort(word_idx, kind="stable")])
        )
        word_offsets = arc_offsets[
            batches.lengths_to_offsets(np.bincount(word_idx, minlength=len(words)))
        ]
        accepted_idx = pa.array(np.arange(len(words)), mask=~accepted)
        return batches.binary_array(ids, word_offsets).take(accepted_idx)


def compile_transducer(entries: Iterable[tuple[bytes, Output]]) -> bytes:
    """Build and serialize the minimal transducer for distinct words and their token ids.

    Words are inserted in sorted order, so only states on the latest word's path can still change.
    Every other state is replaced by an equivalent registered state, or registered if none exists.
    """
    state_registry: dict[bytes, int] = {}
    labels = array("I")
    targets = array("I")
    outputs = array("I")
    output_offsets = array("I", [0])

    def register_state(arcs: list[list]) -> int:
        arc_values = (
            n
            for label, output, target in arcs
            for n in (label, target, len(output), *output)
        )
        signature = array("I", arc_values).tobytes()
        if signature not in state_registry:
            state_registry[signature] = len(state_registry)
            labels.frombytes(
                sum(1 << label for label, _, _ in arcs).to_bytes(32, "little")
            )
            for _, output, target in arcs:
                targets.append(target)
                outputs.extend(output)
                output_offsets.append(len(outputs))
        return state_registry[signature]

    def minimize_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            state_id = register_state(path.pop())
            path[-1][-1][2] = state_id

    register_state([])
    path: list[list[list]] = [[]]
    prev_word = b""
    for word, ids in sorted(
        (word + bytes([_END_OF_WORD]), tuple(ids)) for word, ids in entries
    ):
        prefix_len = len(commonprefix([prev_word, word]))
        minimize_suffix(prefix_len)
        for depth in range(prefix_len):
            arc = path[depth][-1]
            if arc[1] != ids[: len(arc[1])]:
                common_output = commonprefix([arc[1], ids])
                for next_arc in path[depth + 1]:
                    next_arc[1] = arc[1][len(common_output) :] + next_arc[1]
                arc[1] = common_output
            ids = ids[len(arc[1]) :]
        for label in word[prefix_len:]:
            path[-1].append([label, ids, _DEAD_STATE])
            path.append([])
            ids = ()
        prev_word = word
    minimize_suffix(0)
    register_state(path[0])

    first_arc = batches.lengths_to_offsets(np.bitwise_count(np.asarray(labels)))[:-1]
    arrays = [labels, first_arc, targets, output_offsets, outputs]
    return b"".join(
        np.asarray(part, "<u4").tobytes() for part in [[*map(len, arrays)], *arrays]
    )
