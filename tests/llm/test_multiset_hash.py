import re
import struct
from hashlib import sha256

import pytest
import xxhash

from tapelens.llm import multiset_hash
from tests.llm.corpora import make_corpus, make_edge_case_rows, has_python_udf


def reference_fingerprint(text):
    digests = [
        sha256(line.encode()).digest() for line in re.split("\r?\n", text or "") if line
    ]
    lanes = []
    for lane in range(112):
        seed = xxhash.xxh64_intdigest(struct.pack("<i", lane), 42)
        values = [xxhash.xxh64_intdigest(digest, seed) for digest in digests]
        lanes.append(
            sum(values if lane < 16 else [(value & 2) - 1 for value in values])
        )
    return "".join(f"{total % 2**32:08x}" for total in lanes)


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_edge_cases_match_reference_without_python_udf(spark):
    docs = make_corpus(spark, make_edge_case_rows(), clashing=True)
    fingerprinted_df = multiset_hash.with_fingerprints(docs)
    assert fingerprinted_df.columns == docs.columns
    assert not has_python_udf(fingerprinted_df)
    rows = fingerprinted_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(row.fingerprint == reference_fingerprint(row.text) for row in rows)


def test_fingerprint_ignores_order_but_not_multiplicity(spark):
    texts = ["a\nb\nb", "b\r\n\na\nb\n", "a\nb", "a\na\nb", None, ""]
    rows = sorted(
        multiset_hash.with_fingerprints(
            make_corpus(spark, list(enumerate(texts)))
        ).collect()
    )
    fingerprints = [row.fingerprint for row in rows]
    assert [fingerprints.index(value) for value in fingerprints] == [0, 0, 2, 3, 4, 4]
    assert set(fingerprints[4]) == {"0"}


def test_paragraph_repeated_65536_times_does_not_overflow_to_empty(spark):
    docs = spark.sql(r"SELECT repeat('a\n', 65536) AS text, '' AS other")
    row = multiset_hash.compare_texts(docs, ["other"]).first()
    assert row.fingerprint != row.other_fingerprint and row.near_other == 0


def test_fingerprint_updates_incrementally_on_insert_and_delete(spark):
    changes_df = spark.createDataFrame(
        [
            (
                reference_fingerprint(make_paragraphs(range(50))),
                make_paragraphs([7, 8]),
                make_paragraphs([60, 3]),
            )
        ],
        ["old", "gone", "new"],
    )
    update_expr = multiset_hash.inserted(
        multiset_hash.subtract_text("old", "gone"), "new"
    )
    expected = reference_fingerprint(make_paragraphs([*range(7), *range(9, 50), 60, 3]))
    assert changes_df.selectExpr(update_expr).first()[0] == expected


def test_similarity_approximates_paragraph_overlap(spark):
    approx_cases = [
        (make_paragraphs(range(40)), make_paragraphs(range(n, n + 40)), 1 - n / 40)
        for n in (4, 10, 20, 30, 40)
    ]
    exact_cases = [("a\nb", "b\na", 1.0), (None, "", 1.0), ("a", None, 0.0)]
    docs = spark.createDataFrame(
        approx_cases + exact_cases, "text string, other string, share double"
    )
    for row in multiset_hash.compare_texts(docs, ["other"]).collect():
        assert 0 <= row.near_other <= 1
        assert row.near_other == pytest.approx(
            row.share, abs=0 if row[:3] in exact_cases else 0.25
        )


def test_aggregate_fingerprint_matches_concatenated_texts(spark):
    rows = [(1, "a\nb"), (1, "b"), (1, None), (None, "c")]
    fingerprinted_df = multiset_hash.with_fingerprints(make_corpus(spark, rows))
    by_id = dict(
        multiset_hash.aggregate_fingerprints(fingerprinted_df, ["doc_id"]).collect()
    )
    assert by_id == {
        1: reference_fingerprint("a\nb\nb"),
        None: reference_fingerprint("c"),
    }
    assert multiset_hash.aggregate_fingerprints(fingerprinted_df).collect() == [
        (reference_fingerprint("c\nb\nb\na"),)
    ]


def test_empty_table_has_no_fingerprints(spark):
    fingerprinted_df = multiset_hash.with_fingerprints(make_corpus(spark, []))
    assert (
        fingerprinted_df.collect()
        == multiset_hash.aggregate_fingerprints(fingerprinted_df).collect()
        == []
    )
