import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapelens.llm import tokens
from tests.llm.corpora import EDGE_CASE_TEXTS

FRAGMENTS = [*" \n\t\r.,!-'sZ1é×ß \u0085 　 \x1c語😀", "  ", "'ll", "<|endoftext|>"]
TEXTS = st.one_of(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), st.text()
)


def encode_texts(encoder, texts):
    ids, offsets = encoder(pa.array([text.encode() for text in texts], pa.binary()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def encoder(byte_tokenizer_path):
    return tokens.DocumentEncoder(tokens.read_tokenizer_json(byte_tokenizer_path), 2)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, max_size=8))
def test_per_word_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_full_cache_does_not_change_token_ids(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 64)
    for _ in range(2):
        assert encode_texts(encoder, EDGE_CASE_TEXTS) == list(
            map(library_ids, EDGE_CASE_TEXTS)
        )


def test_word_cache_recomputes_only_long_words():
    cache_misses = []

    def reverse_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word[::-1] for word in words.to_pylist()], pa.binary())

    cache = tokens.WordCache(reverse_words)
    long_word = b"xy" * 50
    for words in ([b"ab", long_word, b"cd"], [], [b"ef", b"cd", long_word, b"ab"]):
        assert cache(pa.array(words, pa.binary())).to_pylist() == [
            word[::-1] for word in words
        ]
    assert cache_misses == [b"ab", long_word, b"cd", b"ef", long_word]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(word_tokenizer_path):
    encoder = tokens.DocumentEncoder(tokens.read_tokenizer_json(word_tokenizer_path), 7)
    expected = Tokenizer.from_file(word_tokenizer_path).encode_batch(EDGE_CASE_TEXTS)
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == [
        [*encoding.ids, 7] for encoding in expected
    ]
