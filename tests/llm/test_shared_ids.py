"""Distinct texts that share a doc_id remain separate documents, even on a 32-bit hash collision."""

import pytest
from pyspark.sql import functions as F

from tapelens.llm import passages, pii, simhash
from tests.llm.corpora import make_corpus


@pytest.fixture(scope="module")
def twins(spark) -> list[str]:
    """Return two unrelated texts whose 32-bit hashes collide. The email addresses are synthetic."""
    text_expr = (
        "concat('user', id, '@example.org wrote ', sha2(string(id), 512)) AS text"
    )
    by_hash = spark.range(400_000).selectExpr(text_expr).groupBy(F.hash("text"))
    collisions_df = by_hash.agg(
        F.sort_array(F.collect_list("text")).alias("texts")
    ).filter("size(texts) = 2")
    return min(row.texts for row in collisions_df.collect())


def test_colliding_texts_are_not_dropped_as_near_duplicates(spark, twins):
    deduped_df = simhash.drop_near_duplicates(
        make_corpus(spark, [(None, text) for text in twins])
    )
    assert sorted(row.text for row in deduped_df.collect()) == twins


def test_colliding_texts_are_redacted_independently(spark, twins):
    redacted_df = pii.redact_personal_data(
        make_corpus(spark, [(None, text) for text in twins])
    )
    expected = sorted("[EMAIL]" + text[text.index(" ") :] for text in twins)
    assert sorted(row.text for row in redacted_df.collect()) == expected


def test_passages_are_removed_only_from_duplicated_text(spark, twins):
    docs_df = make_corpus(spark, [(1, twins[0]), (None, twins[0]), (None, twins[1])])
    null_id_rows = (
        passages.remove_repeated_passages(docs_df).filter("doc_id IS NULL").collect()
    )
    assert sorted(bytes(row.kept) for row in null_id_rows) == [b"", twins[1].encode()]
