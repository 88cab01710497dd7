"""Batched SentencePiece operations: pre-tokenize texts into chunks, encode chunks and decode ids.

Chunks are UTF-8 encoded, with the model's whitespace marker represented by a plain space.
"""

import re
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tapelens.llm import batches

WORD_MARKER = "▁"

_BLANK, _LINE_FEED = b" \n"


class PieceModel:
    """A SentencePiece BPE model whose pieces never cross word boundaries."""

    def __init__(self, serialized: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        self._pieces = [entry.piece for entry in model.pieces]
        crosses_word_boundary = re.compile(f"[^{WORD_MARKER}]{WORD_MARKER}").search
        if (
            trainer.model_type != trainer.BPE
            or model.denormalizer_spec.precompiled_charsmap
        ):
            raise ValueError(
                "only BPE models without rules for denormalising are supported"
            )
        if (
            any(map(crosses_word_boundary, self._pieces))
            or not normalizer.escape_whitespaces
        ):
            raise ValueError("the model has pieces that cross whitespace markers")

        self._library = SentencePieceProcessor(model_proto=serialized)
        self.end_id = self._library.eos_id()
        self.id_type = np.dtype("<u2" if len(self._pieces) <= 1 << 16 else "<u4")
        self._prefix = b" " * normalizer.add_dummy_prefix
        self._trims = normalizer.remove_extra_whitespaces
        self._rewrites = self._trims or bool(normalizer.precompiled_charsmap)
        self._cuts_lines = trainer.byte_fallback and "\n" not in "".join(self._pieces)

        # Chunks are already normalized, so disable normalization in the copy that encodes them.
        normalizer.precompiled_charsmap = b""
        normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = False
        self._segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into chunks and return a flat chunk array with per-text offsets into it.

        A chunk is a word plus all its leading whitespace markers, since one piece may span several
        markers. If the model encodes newlines only through byte fallback, each newline is a separate
        chunk; otherwise the words on either side would end up in the same chunk.
        """
        data, starts = batches.flat(self._normalised(texts))
        is_space = data == _BLANK
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[starts] = True
        if self._cuts_lines:
            newlines = np.flatnonzero(data == _LINE_FEED)
            is_boundary[newlines] = is_boundary[newlines + 1] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return batches.binary_array(data, chunk_offsets), np.searchsorted(
            chunk_offsets, starts
        )

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk into token ids, packed as ``id_type``."""
        id_lists = self._segmenter.encode(chunks.to_pylist(), num_threads=1)
        ids = np.fromiter(chain.from_iterable(id_lists), self.id_type)
        return batches.binary_array(
            ids, batches.lengths_to_offsets(list(map(len, id_lists)))
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, skipping null and out-of-range ids.

        Decoding is vectorized over the batch. It falls back to SentencePiece only if byte pieces do
        not form valid UTF-8 characters or the model removes extra whitespace.
        """
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = batches.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        invalid_idx = np.flatnonzero((ids < 0) | (ids >= len(self._pieces)))
        ids, offsets = np.delete(ids, invalid_idx), offsets - np.searchsorted(
            invalid_idx, offsets
        )

        data, token_offsets = batches.flat(self._spellings.take(ids))
        starts = token_offsets[offsets]
        nonempty_starts = starts[:-1][starts[:-1] < starts[1:]]
        first_ids = ids[np.searchsorted(token_offsets, nonempty_starts, "right") - 1]
        prefix_offsets = nonempty_starts[
            self._is_marked[first_ids] & bool(self._prefix)
        ]
        starts -= np.searchsorted(prefix_offsets, starts)
        texts = batches.binary_array(np.delete(data, prefix_offsets), starts)

        control_offsets = token_offsets[:-1][token_offsets[:-1] == token_offsets[1:]]
        splits_character = (
            data[control_offsets[control_offsets < len(data)]] >> 6 == 0b10
        )
        if not (self._trims or splits_character.any()) and _is_utf8(texts):
            return texts.view(pa.string())
        rows = (ids[start:end].tolist() for start, end in pairwise(offsets))
        return pa.array(
            [self._library.decode(row) if row else "" for row in rows], pa.string()
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self._rewrites:
            texts = pa.array(
                map(self._library.normalize, texts.to_pylist()), pa.binary()
            )
        else:
            prefixes = pc.if_else(pc.equal(texts, b""), b"", self._prefix)
            texts = pc.binary_join_element_wise(prefixes, texts.cast(pa.binary()), b"")
        return pc.replace_substring(texts, WORD_MARKER, " ")

    @cached_property
    def _spellings(self) -> pa.Array:
        def decode_piece(token_id: int, piece: str) -> bytes:
            if self._library.is_byte(token_id):
                return bytes([int(piece[1:-1], 16)])
            if self._library.is_control(token_id) or self._library.is_unknown(token_id):
                return self._library.decode([token_id]).encode()
            return piece.replace(WORD_MARKER, " ").encode()

        return pa.array(
            [decode_piece(*entry) for entry in enumerate(self._pieces)], pa.binary()
        )

    @cached_property
    def _is_marked(self) -> np.ndarray:
        return np.array([piece.startswith(WORD_MARKER) for piece in self._pieces])


def _is_utf8(texts: pa.Array) -> bool:
    try:
        texts.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True
