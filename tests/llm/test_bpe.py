import random
from collections import Counter
from hashlib import sha256
from itertools import product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tapelens.llm import bpe, queries
from tapelens.llm.transducer import Transducer, compile_transducer
from tests.llm.corpora import make_corpus, make_edge_case_rows, load_sample_rows


@pytest.fixture(scope="module")
def library(word_tokenizer_path):
    tokenizer = Tokenizer.from_file(word_tokenizer_path)

    def round_trip(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return round_trip


def lookup_token_ids(transducer, words):
    packed = transducer.look_up(pa.array(words, pa.binary())).to_pylist()
    return [None if ids is None else tuple(np.frombuffer(ids, "<u4")) for ids in packed]


def count_minimal_states(entries):
    """Count one state per distinct suffix-to-output mapping, ignoring the common output prefix."""
    terminated = {word + b"$": ids for word, ids in entries.items()}
    state_signatures = set()
    for prefix in {
        word[:size] for word in terminated for size in range(1, len(word) + 1)
    }:
        suffix_outputs = {
            word[len(prefix) :]: ids
            for word, ids in terminated.items()
            if word.startswith(prefix)
        }
        common_length = len(commonprefix(list(suffix_outputs.values())))
        state_signatures.add(
            frozenset(
                (suffix, ids[common_length:]) for suffix, ids in suffix_outputs.items()
            )
        )
    return len(state_signatures) + 1


@pytest.mark.parametrize("seed", range(12))
def test_transducer_is_exact_and_minimal(seed):
    rng = random.Random(seed)
    words = [
        bytes(word) for size in range(5) for word in product(b"\x00a\xc3", repeat=size)
    ]
    sampled_words = rng.sample(words, 8 * seed)
    entries = {
        word: tuple(rng.choices([1, 70_000], k=rng.randint(0, 3)))
        for word in sampled_words
    }
    transducer = Transducer.from_buffer(compile_transducer(entries.items()))
    assert lookup_token_ids(transducer, words) == list(map(entries.get, words))
    assert transducer.state_count == count_minimal_states(entries)


def test_sample_matches_reference_tokenizer(spark, sample_dir, library):
    expected = []
    for doc_id, text in load_sample_rows(sample_dir):
        ids, decoded = library(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("max_words", [0, 30, 100_000])
def test_edge_cases_match_reference_tokenizer_for_any_lexicon_size(
    spark, word_tokenizer_path, library, max_words
):
    rng = random.Random(0)
    characters = [chr(code) for code in (*range(0x3100), *range(0x1F300, 0x1FB00))] + [
        " "
    ] * 2000
    random_rows = [(n, "".join(rng.choices(characters, k=200))) for n in range(40)]
    long_words = [
        (0, "".join(rng.choices("etaoin", k=5000))),
        (0, "a" * 20_001),
        (0, "=" * 65),
    ]
    docs = make_corpus(
        spark,
        [
            *make_edge_case_rows(),
            *make_edge_case_rows()[:11],
            *random_rows,
            *long_words,
        ],
        clashing=True,
    )
    lexicon = bpe.build_lexicon(docs, word_tokenizer_path, max_words=max_words)
    encoded_df = docs.select("text", bpe.encode("text", lexicon).alias("ids"))
    rows = encoded_df.withColumn(
        "decoded", bpe.decode("ids", word_tokenizer_path)
    ).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (row.ids, row.decoded) == library(row.text)


def test_lexicon_file_contains_most_frequent_words(
    spark, tmp_path, word_tokenizer_path, library
):
    texts = ["Often, often twice once", "often\ttwice Often, Often,", None, "often"]
    docs = make_corpus(spark, list(enumerate(texts)))
    counts = {bytes(word).decode(): n for word, n in bpe.word_counts(docs).collect()}
    assert counts == Counter(" ".join(filter(None, texts)).split())
    lexicon = bpe.build_lexicon(docs, word_tokenizer_path, str(tmp_path), max_words=2)
    actual = lookup_token_ids(
        Transducer.map_file(lexicon.path), [b"Often,", b"often", b"twice", b"oft"]
    )
    assert actual == [
        tuple(library("Often,")[0]),
        tuple(library("often")[0]),
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("max_words", "expected"),
    [(0, ""), (1, "a"), (2, "a"), (3, "abc"), (5, "abcd"), (9, "abcdef")],
)
def test_frequent_words_respects_limit_without_shuffle(spark, max_words, expected):
    counts_df = spark.createDataFrame(
        pa.table({"word": list("abcdef"), "n": [2**62, 9, 9, 3, 2, 2]})
    )
    frequent_df = bpe.frequent_words(counts_df, max_words)
    assert "".join(sorted(row.word for row in frequent_df.collect())) == expected
    assert "Exchange" not in frequent_df._jdf.queryExecution().executedPlan().toString()


def test_decode_skips_invalid_token_ids(spark, word_tokenizer_path):
    ids_df = spark.createDataFrame(
        [([320, None, -1, 10**6, 49407],), (None,), ([],)], "ids array<int>"
    )
    decoded = ids_df.select(bpe.decode("ids", word_tokenizer_path)).collect()
    assert decoded == [("a</w> <|endoftext|>",), ("",), ("",)]


def test_round_trip_of_empty_table_is_empty(spark, word_tokenizer_path):
    docs = make_corpus(spark, [])
    assert docs.select(
        bpe.round_trip("text", bpe.build_lexicon(docs, word_tokenizer_path))
    ).isEmpty()


def test_rejects_tokenizer_that_preserves_whitespace(spark, byte_tokenizer_path):
    with pytest.raises(ValueError, match="drops white space"):
        bpe.build_lexicon(make_corpus(spark, []), byte_tokenizer_path)
