"""Byte-pair encoding (BPE) backed by a precompiled lexicon of frequent words, and decoding.

Spark computes word counts over the corpus. The most frequent words are encoded once and compiled,
with their token ids, into a finite-state transducer (FST) that every executor memory-maps. Encoding
looks words up in the FST and falls back to BPE merging on a miss, so the ids always match those of
the ``tokenizers`` library.

The tokenizer must be a BPE that drops whitespace between words, as those with an end-of-word suffix
do. Its own normaliser and pre-tokenizer process the lexicon misses; the merges are applied here.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tapelens.llm import batches
from tapelens.llm.corpus import text_or_empty
from tapelens.llm.merges import MergeTable
from tapelens.llm.tokens import BYTE_SYMBOLS, ID_TYPE, ids_by_text, read_tokenizer_json
from tapelens.llm.transducer import Transducer, compile_transducer
from tapelens.session import new_workspace_path, stored
from tapelens.sources.files import Folder

MAX_LEXICON_WORDS = 200_000

# Counts within about 4% share a band. There are at most 1,009 bands, regardless of corpus size.
_FREQUENCY_BAND = "floor(16 * log2(n))"
_WORD_COUNT_BUFFER_SIZE = 1_500_000
_MERGE_BATCH_SIZE = 8_192
_UNSUPPORTED_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)

_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_TRAILING_PUNCTUATION = ".,"
_PLAIN_WORD = re.compile(
    f"([{_LETTERS}]{{1,{len(_LETTERS)}}})([{_TRAILING_PUNCTUATION}]?)"
)


@dataclass(frozen=True)
class Lexicon:
    """Paths to a compiled lexicon in shared storage and to the tokenizer it was built with."""

    path: str
    tokenizer_path: str


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Count each ``word`` (UTF-8 bytes delimited by ASCII whitespace) across all texts."""
    batches.limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(text_or_empty(text_col).cast("binary"))
    partial_counts = texts.mapInArrow(_count_words, "word binary, n long")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, max_words: int) -> DataFrame:
    """Return at most ``max_words`` of the most frequent words in the output of ``word_counts``.

    The threshold comes from a histogram of the counts, which avoids a global sort or moving all
    words to one task. Each frequency band is included or excluded as a whole.
    """
    banded = stored(
        counts.selectExpr("word", f"{_FREQUENCY_BAND} AS band"), "word-bands"
    )
    total_words = 0
    for band, band_size in sorted(
        banded.groupBy("band").count().collect(), reverse=True
    ):
        total_words += band_size
        if total_words > max_words:
            return banded.filter(F.col("band") > band).select("word")
    return banded.select("word")


def build_lexicon(
    docs: DataFrame,
    tokenizer_path: str,
    output_dir: str | None = None,
    max_words: int = MAX_LEXICON_WORDS,
    max_word_bytes: int = 48,
    text_col: str = "text",
) -> Lexicon:
    """Compile the most frequent repeated words into a new file, by default in the shared workspace.

    ``max_words`` and ``max_word_bytes`` bound the lexicon size. They affect the lookup hit rate but
    never the token ids, so even a lexicon built from an empty table can encode any text.
    """
    spark = docs.sparkSession
    get_encoder = batches.broadcast_per_worker(
        spark, _WordEncoder, *_load_merge_rules(tokenizer_path)
    )

    def encode_words(words: pa.Array) -> pa.Array:
        return get_encoder().packed_ids(words)

    counts = word_counts(docs, text_col).filter(
        f"n > 1 AND length(word) <= {max_word_bytes}"
    )
    top_words = frequent_words(counts, max_words)
    entries = top_words.select(
        "word", F.arrow_udf(encode_words, "binary")("word")
    ).toArrow()
    words, packed_ids = (column.to_pylist() for column in entries.columns)
    fst_bytes = compile_transducer(
        zip(words, (memoryview(ids).cast("I") for ids in packed_ids))
    )

    folder = Folder(spark, output_dir or new_workspace_path(spark, "lexicon"))
    filename = f"lexicon-{uuid.uuid4().hex}.fst"
    folder.write_bytes(filename, fst_bytes)
    return Lexicon(f"{folder.path}/{filename}", tokenizer_path)


def encode(text: Column | str, lexicon: Lexicon) -> Column:
    """Encode a text as an array of token ids, without adding special tokens.

    Special tokens already in the text map to their ids. Null, empty or blank text gives an empty
    array. This is a column expression, so every row is encoded independently, including duplicates.
    """
    get_encoder = _broadcast_encoder(lexicon)
    return batches.map_texts(text, lambda texts: get_encoder()(texts), "array<int>")


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    get_decoder = _broadcast_decoder(tokenizer_path)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return get_decoder()(id_lists)

    return F.arrow_udf(decode_batch, "string")(ids)


def round_trip(text: Column | str, lexicon: Lexicon) -> Column:
    """Encode and decode a text in a single UDF, returning a struct of ``ids`` and ``decoded``."""
    get_encoder = _broadcast_encoder(lexicon)
    get_decoder = _broadcast_decoder(lexicon.tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_encoder()(texts)
        return pa.StructArray.from_arrays([ids, get_decoder()(ids)], ["ids", "decoded"])

    return batches.map_texts(
        text, encode_and_decode, "struct<ids: array<int>, decoded: string>"
    )


def _count_words(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sum_counts(partial_counts: list[pa.StructArray]) -> pa.RecordBatch:
        words, counts = pa.concat_arrays(partial_counts).flatten()
        encoded = words.dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), counts.to_numpy()).astype(
            np.int64
        )
        return pa.record_batch({"word": encoded.dictionary, "n": totals})

    buffer = []
    for batch in texts:
        buffer.append(pc.value_counts(batches.split_words(batch[0])[0]))
        if sum(map(len, buffer)) >= _WORD_COUNT_BUFFER_SIZE:
            yield sum_counts(buffer)
            buffer = []
    if buffer:
        yield sum_counts(buffer)


def _load_merge_rules(
    tokenizer_path: str,
) -> tuple[str, dict[str, int], np.ndarray, np.ndarray]:
    """Load a tokenizer as ``_WordEncoder`` arguments that are cheap to broadcast and deserialise."""
    config = json.loads(read_tokenizer_json(tokenizer_path))
    model = config["model"]
    added_tokens = config["added_tokens"]
    preprocessor_config = json.loads(Tokenizer(BPE()).to_str()) | {
        step: config[step] for step in ("normalizer", "pre_tokenizer")
    }
    pre_tokenizer = Tokenizer.from_str(json.dumps(preprocessor_config)).pre_tokenizer
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or any(token["normalized"] or token["single_word"] for token in added_tokens)
        or pre_tokenizer is None
        or [piece for piece, _ in pre_tokenizer.pre_tokenize_str(" a \n b")]
        != ["a", "b"]
    ):
        raise ValueError(f"{tokenizer_path} is not a plain BPE that drops white space")

    vocabulary = model["vocab"]
    suffix = model["end_of_word_suffix"] or ""
    characters = [token for token in vocabulary if len(token) == 1]
    alphabet = np.full((2, max(map(ord, characters)) + 2), -1, np.int32)
    for character in characters:
        alphabet[:, ord(character)] = vocabulary[character], vocabulary.get(
            character + suffix, -1
        )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = np.array(
        [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
    )
    return (
        json.dumps(preprocessor_config),
        {token["content"]: token["id"] for token in added_tokens},
        alphabet,
        merges,
    )


def _to_byte_symbols(letters: str) -> str:
    if letters.isascii():
        return letters
    return letters.encode().decode("latin-1").translate(BYTE_SYMBOLS)


class _WordEncoder:
    """Encodes words without a lexicon. ``alphabet`` maps characters to non-final and final ids."""

    def __init__(
        self,
        preprocessor_json: str,
        special_tokens: dict[str, int],
        alphabet: np.ndarray,
        merges: np.ndarray,
    ) -> None:
        tokenizer = Tokenizer.from_str(preprocessor_json)
        self._normalise = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = special_tokens
        escaped_tokens = sorted(map(re.escape, special_tokens), key=len, reverse=True)
        self._split_special = re.compile(
            f"({'|'.join(escaped_tokens) or '(?!)'})"
        ).split
        self._alphabet = alphabet
        self._table = MergeTable(merges)
        # Fast path: most lexicon misses are Latin letters plus an optional period or comma. Skip
        # the normaliser and pre-tokenizer if they would only lowercase and split off punctuation.
        self._knows_plain_words = not any(
            map(_PLAIN_WORD.fullmatch, special_tokens)
        ) and all(
            self._pieces(_LETTERS + punctuation)
            == [_to_byte_symbols(_LETTERS.lower()), punctuation]
            for punctuation in _TRAILING_PUNCTUATION
        )

    def packed_ids(self, words: pa.Array) -> pa.Array:
        batch_starts = range(0, max(1, len(words)), _MERGE_BATCH_SIZE)
        word_batches = (words.slice(start, _MERGE_BATCH_SIZE) for start in batch_starts)
        return pa.concat_arrays(list(map(self._merge, word_batches)))

    def _pieces(self, text: str) -> list[str]:
        return [piece for piece, _ in self._split(self._normalise(text))]

    def _merge(self, words: pa.Array) -> pa.Array:
        pieces, word_offsets, special_ids = [], [0], {}
        for word in words.to_numpy(zero_copy_only=False):
            text = word.decode(errors="replace")
            if self._knows_plain_words and (match := _PLAIN_WORD.fullmatch(text)):
                pieces += _to_byte_symbols(match[1].lower()), match[2]
            else:
                for position, part in enumerate(self._split_special(text)):
                    if position % 2:
                        special_ids[len(pieces)] = self._special[part]
                    pieces += [" "] if position % 2 else self._pieces(part)
            word_offsets.append(len(pieces))

        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        piece_index, position = batches.expand_segments(lengths)
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        is_last = (position == lengths[piece_index] - 1).astype(np.intp)
        ids = self._alphabet[
            is_last, np.minimum(code_points, self._alphabet.shape[1] - 1)
        ]
        ids[batches.lengths_to_offsets(lengths)[list(special_ids)]] = list(
            special_ids.values()
        )
        valid_lengths = np.bincount(piece_index[ids >= 0], minlength=len(pieces))
        ids, lengths = self._table.merge(ids[ids >= 0], valid_lengths)
        return batches.binary_array(
            ids.astype(ID_TYPE), batches.lengths_to_offsets(lengths)[word_offsets]
        )


class _Encoder:
    def __init__(self, lexicon_name: str, *merge_rules) -> None:
        self._transducer = Transducer.map_file(SparkFiles.get(lexicon_name))
        self._merger = _WordEncoder(*merge_rules)

    def __call__(self, texts: pa.Array) -> pa.Array:
        ids, offsets = ids_by_text(*batches.split_words(texts), self._packed_ids)
        return batches.list_array(ids.view(np.int32), offsets)

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        lexicon_ids = self._transducer.look_up(words)
        is_miss = lexicon_ids.is_null()
        return pc.replace_with_mask(
            lexicon_ids, is_miss, self._merger.packed_ids(words.filter(is_miss))
        )


class _Decoder:
    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        vocab_size = max(tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            [*map(tokenizer.id_to_token, range(vocab_size)), None], pa.string()
        )
        self._joiner = tokenizer.decoder

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64)
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        offsets = batches.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        if tokens.null_count:
            offsets = batches.lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = batches.list_array(tokens.drop_null(), offsets)
        if self._joiner is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self._joiner.decode, token_lists.to_pylist()), pa.string())


def _broadcast_encoder(lexicon: Lexicon) -> Callable[[], _Encoder]:
    spark = SparkSession.active()
    spark.sparkContext.addFile(lexicon.path)
    factory = partial(_Encoder, lexicon.path.rpartition("/")[2])
    return batches.broadcast_per_worker(
        spark, factory, *_load_merge_rules(lexicon.tokenizer_path)
    )


def _broadcast_decoder(tokenizer_path: str) -> Callable[[], _Decoder]:
    batches.limit_arrow_batch_size(SparkSession.active())
    return batches.broadcast_per_worker(
        SparkSession.active(), _Decoder, read_tokenizer_json(tokenizer_path)
    )
