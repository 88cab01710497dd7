import re
from collections import Counter, defaultdict

import duckdb
import pytest

from tapelens.llm import exact_dedup, queries
from tapelens.llm.sql import EXACT_DUPLICATES_SQL
from tests.llm.corpora import (
    assert_columns_untouched,
    make_corpus,
    nulls_last,
    make_edge_case_rows,
)


def make_skewed_rows():
    variants = [
        "hot text",
        "hot\ttext",
        "hot \r\n text",
        "hot text ",
        "Hot text",
        "hot text",
    ]
    hot_key_rows = [(1000 + n, variants[n % 6]) for n in range(300)]
    return [
        *make_edge_case_rows(),
        *hot_key_rows,
        hot_key_rows[0],
        *((2000 + n, f"text {n // 2}") for n in range(200)),
    ]


def group_duplicate_ids(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [sorted(ids, key=nulls_last) for ids in groups.values()]


def test_sample_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.execute(EXACT_DUPLICATES_SQL)
    actual = queries.exact_duplicates(spark, sample_dir)
    assert actual.columns == [column[0] for column in expected.description]
    assert sorted(actual.collect()) == sorted(expected.fetchall())


@pytest.mark.parametrize("counters", [1, 8, 4096])
def test_result_is_independent_of_number_of_counters(spark, counters):
    rows = make_skewed_rows()
    docs = make_corpus(spark, rows, clashing=True)
    flagged_rows = exact_dedup.exact_duplicates(docs, counters).drop("digest").collect()
    assert Counter(map(tuple, flagged_rows)) == Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in group_duplicate_ids(rows)
        for rank, doc_id in enumerate(ids)
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs, counters)
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        g[0] for g in group_duplicate_ids(rows)
    )
    assert_columns_untouched(deduped_df, docs)


def test_heavy_hitters_are_bounded_and_include_all_frequent_digests(spark):
    digests = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "binary(string(CASE WHEN id % 3 = 0 THEN -1 WHEN id > 45000 THEN -2 ELSE id END)) AS digest"
    )
    heavy_hitters = {
        bytes(d): n
        for d, n in exact_dedup.find_heavy_hitters(digests, counters=15).collect()
    }
    assert len(heavy_hitters) <= 15
    assert 20_000 - 60_000 / 16 <= heavy_hitters[b"-1"] <= 20_000
    assert 10_000 - 60_000 / 16 <= heavy_hitters[b"-2"] <= 10_000


def test_only_duplicated_texts_are_compared(spark, monkeypatch):
    compared_ids = []
    original_first_of_each = exact_dedup.first_of_each

    def spy_first_of_each(df, *order_by):
        compared_ids.extend(row.row.doc_id for row in df.collect())
        return original_first_of_each(df, *order_by)

    monkeypatch.setattr(exact_dedup, "first_of_each", spy_first_of_each)
    hot_key_rows = [(n, "hot") for n in range(90)]
    unique_rows = [(n, f"text {n}") for n in range(100, 110)]
    docs = make_corpus(
        spark, [*hot_key_rows, *unique_rows, (200, "a pair"), (201, "a\tpair")]
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs, counters=1)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        0,
        *range(100, 110),
        200,
    ]
    assert sorted(compared_ids) == [0, 200, 201]


def test_empty_table_has_no_duplicates(spark):
    assert exact_dedup.exact_duplicates(make_corpus(spark, [])).collect() == []
    assert exact_dedup.drop_exact_duplicates(make_corpus(spark, [])).collect() == []
