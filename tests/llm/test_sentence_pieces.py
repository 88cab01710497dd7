import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tapelens.llm import batches
from tapelens.llm.piece_model import PieceModel
from tapelens.llm.queries import PIECE_MODEL, sentence_piece_round_trip
from tapelens.llm.sentence_pieces import BROADCAST_BYTES, chunk_table, decode, encode
from tapelens.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_rows,
    load_sample_rows,
)

FRAGMENTS = [*" ▁\n\r\t;é😀𝔘\x001", "  ", " " * 17, "the", "<s>"]


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


def generate_fuzzed_texts(count: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))) for _ in range(count)]


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, BROADCAST_BYTES])
def test_edge_case_rows_match_sentencepiece_for_any_broadcast_limit(
    spark, model_path, library, broadcast_bytes
):
    shared_prefix_text = " ".join("x" * 40 + suffix for suffix in "abcabc")
    rows = [
        *make_edge_case_rows(),
        (5, shared_prefix_text),
        *enumerate(generate_fuzzed_texts(300), 1000),
    ]
    encoded_df = encode(
        make_corpus(spark, rows, clashing=True), model_path, True, broadcast_bytes
    )
    actual = encoded_df.withColumn("text", decode("ids", model_path)).collect()
    expected_ids = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    expected = [(doc_id, ids, library.decode(ids)) for doc_id, ids in expected_ids]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_round_trip_query_matches_sentencepiece(spark, sample_dir, library):
    expected = []
    for doc_id, text in load_sample_rows(sample_dir):
        ids = library.encode(text, add_eos=True)
        hash_inputs = " ".join(map(str, ids)), library.decode(ids)
        expected.append(
            (doc_id, len(ids), *(sha256(s.encode()).hexdigest() for s in hash_inputs))
        )
    actual = sentence_piece_round_trip(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_chunk_table_deduplicates_chunks_across_corpus(spark, model_path):
    table = chunk_table(
        make_corpus(spark, [(n, "to be  or\nto be") for n in range(9)]), model_path
    )
    counts = sorted((bytes(row.chunk), row.n) for row in table.rows.collect())
    assert counts == [(b"\n", 9), (b"  or", 9), (b" be", 18), (b" to", 9), (b"to", 9)]


@pytest.mark.parametrize("prefix", [True, False])
@pytest.mark.parametrize("trims", [True, False])
def test_chunked_segmentation_matches_full_text_segmentation(model_path, prefix, trims):
    proto = ModelProto.FromString(Path(model_path).read_bytes())
    proto.normalizer_spec.add_dummy_prefix = prefix
    proto.normalizer_spec.remove_extra_whitespaces = trims
    model = PieceModel(proto.SerializeToString())
    processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
    # The last text is deliberately invalid UTF-8.
    texts = [
        *(text.encode() for text in EDGE_CASE_TEXTS + generate_fuzzed_texts(5000)),
        b"a\xe2\x96 \xff\n",
    ]
    chunks, doc_offsets = model.chunks(pa.array(texts))
    data, offsets = batches.flat(model.segment(chunks))
    id_lists = batches.list_array(
        data.view(model.id_type).astype("i4"), offsets[doc_offsets] // 2
    )
    assert id_lists.to_pylist() == processor.encode(texts)
    expected = [processor.decode([*ids, 2]) for ids in id_lists.to_pylist()]
    assert model.decode(id_lists).to_pylist() == expected


def test_decoding_random_ids_matches_sentencepiece(model_path, library):
    model = PieceModel(Path(model_path).read_bytes())
    rng = random.Random(4)
    pieces = [
        "<unk>",
        "<s>",
        "</s>",
        "▁",
        "▁▁",
        "▁a",
        "b",
        "<0x20>",
        "<0xC3>",
        "<0xA9>",
        "<0xE2>",
    ]
    for _ in range(3000):
        ids = list(map(library.piece_to_id, rng.choices(pieces, k=rng.randint(1, 4))))
        assert model.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
            library.decode(ids)
        ]


def test_null_and_unknown_ids_are_skipped(spark, model_path, library):
    [token_id] = library.encode("word")
    ids_df = spark.sql(
        f"VALUES (array(NULL, {token_id}, -1, 99999, {token_id})), (NULL), (array())"
    )
    assert [text for [text] in ids_df.select(decode("col1", model_path)).collect()] == [
        "word word",
        "",
        "",
    ]


def test_encode_handles_empty_input_and_null_or_empty_text(spark, model_path):
    assert encode(make_corpus(spark, []), model_path).collect() == []
    blank_df = make_corpus(spark, [(1, None), (2, "")]).toDF("key", "body")
    encoded_df = encode(
        blank_df, model_path, add_end=False, id_col="key", text_col="body"
    )
    assert sorted(map(tuple, encoded_df.collect())) == [(1, []), (2, [])]


def test_rejects_model_with_pieces_spanning_whitespace(spark, model_path, tmp_path):
    proto = ModelProto.FromString(Path(model_path).read_bytes())
    proto.pieces.add(piece="▁of▁the")
    (tmp_path / "crossing.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="cross whitespace"):
        encode(make_corpus(spark, [(1, "of the")]), str(tmp_path / "crossing.model"))
