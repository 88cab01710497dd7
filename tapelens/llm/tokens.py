"""Encode text with the ``tokenizers`` library, caching the token ids of repeated words."""

import os
import re
from array import array
from collections.abc import Callable, Iterable
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tapelens.llm import batches

ID_TYPE = np.dtype("<u4")

_MEMO_BYTES = 40 * batches.MIB
_MAX_CACHED_WORD_BYTES = 40

# Latin letters with an optional leading space form one pre-token and can skip the pre-tokenizer.
_PLAIN_WORD = r"^ ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+$"

# Byte-level vocabularies map non-printable bytes to code points starting at 256.
BYTE_SYMBOLS = {n: n for n in range(256)} | dict(
    zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], count(256))
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(tokenizer_path: str) -> str:
    """Read a tokenizer's JSON. It is broadcast, so executors do not need a copy of the file."""
    return Path(tokenizer_path).read_text(encoding="utf-8")


def ids_by_text(
    words: pa.Array, text_offsets: np.ndarray, encode: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated token ids and per-text offsets, encoding each distinct word once."""
    dict_array = words.dictionary_encode()
    data, offsets = batches.flat(encode(dict_array.dictionary).take(dict_array.indices))
    return data.view(ID_TYPE), offsets[text_offsets] // ID_TYPE.itemsize


class WordCache:
    """Maps distinct words to packed token ids, calling ``encode`` only for cache misses.

    Short words are cached in two size-bounded Arrow arrays, so a batch lookup creates no per-word
    Python objects.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]) -> None:
        self._encode = encode
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, words: pa.Array) -> pa.Array:
        positions = pc.index_in(self._words, value_set=words)
        hit_idx = positions.drop_null().to_numpy()
        cached_ids = self._ids.filter(positions.is_valid())
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        new_words = words.take(miss_idx)
        new_ids = self._encode(new_words)
        self._remember(new_words, new_ids)
        return _scatter_parts([cached_ids, new_ids], [hit_idx, miss_idx])

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        is_cacheable = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_BYTES)
        self._words = pa.concat_arrays([self._words, words.filter(is_cacheable)])
        self._ids = pa.concat_arrays([self._ids, ids.filter(is_cacheable)])
        while self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]


class DocumentEncoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)`` and appends ``end_id``.

    With a byte-level tokenizer, texts are split at boundaries that no token can span, and the ids
    of short words are kept in a bounded cache. Other tokenizers encode each text whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._by_word = _respects_word_boundaries(self._tokenizer)
        self._memo = WordCache(self._packed_ids)
        self._end_id = end_id
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offset into them."""
        data, offsets = batches.flat(texts)
        is_boundary = (
            _word_boundary_mask(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = batches.binary_array(data, boundaries)
        ids, id_offsets = ids_by_text(
            words, np.searchsorted(boundaries, offsets), self._memo
        )
        return np.insert(ids, id_offsets[1:], self._end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        if not self._by_word:
            return self._split_and_merged(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_idx = np.flatnonzero(is_plain)
        other_idx = np.flatnonzero(~is_plain)
        parts = [
            self._merged(words.take(plain_idx)),
            self._split_and_merged(words.take(other_idx)),
        ]
        return _scatter_parts(parts, [plain_idx, other_idx])

    def _merged(self, words: pa.Array) -> pa.Array:
        data, offsets = batches.flat(words)
        symbols = data.tobytes().decode("latin-1").translate(BYTE_SYMBOLS)
        tokenize = self._merge
        bounds = pairwise(offsets.tolist())
        return _pack_ids(
            [token.id for token in tokenize(symbols[start:end])]
            for start, end in bounds
        )

    def _split_and_merged(self, words: pa.Array) -> pa.Array:
        texts = (word.decode(errors="replace") for word in words.to_pylist())
        return _pack_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], DocumentEncoder]:
    batches.limit_arrow_batch_size(spark)
    return batches.broadcast_per_worker(
        spark, DocumentEncoder, read_tokenizer_json(tokenizer_path), end_id
    )


def _pack_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("I"), [0]
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return batches.binary_array(np.asarray(ids, ID_TYPE), np.array(offsets))


def _scatter_parts(parts: list[pa.Array], indices: list[np.ndarray]) -> pa.Array:
    """Combine ``parts`` into one array, placing each part's values at its ``indices``."""
    return pa.concat_arrays(parts).take(np.argsort(np.concatenate(indices)))


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span a boundary marked by ``_word_boundary_mask``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch(r"<[\w|/]+>", token.content) and not token.rstrip
            for token in added_tokens
        )
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark where whitespace starts, a single newline ends, or punctuation follows a letter."""
    prev_byte, byte = data[:-1], data[1:]
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = ((byte == ord(" ")) | (byte == ord("\n"))) & (prev_byte > ord(" "))
    # Non-ASCII whitespace is two bytes starting with 0xC2, or three starting with 0xE1 to 0xE3.
    mask[2:-1] &= data[:-2] != 0xC2
    mask[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_letter = (data | 0x20) - ord("a") < 26
    mask[1:-1] |= mask[:-2] & (prev_byte == ord("\n")) & is_letter[1:]
    is_punctuation = (byte > ord(" ")) & (byte <= ord(".")) & (byte != ord("'"))
    mask[1:-1] |= is_punctuation & is_letter[:-1]
    return mask
