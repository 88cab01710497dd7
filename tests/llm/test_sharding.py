import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tapelens.llm import queries, sharding
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    generate_prose,
    has_python_udf,
    load_sample_rows,
)


def shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_sample_data_is_balanced_without_python_udfs(spark, sample_dir):
    sharded_df = queries.balanced_shards(spark, sample_dir)
    assert not has_python_udf(sharded_df)
    assert (
        "string"
        not in spark.read.parquet(*sharded_df.inputFiles()).schema.simpleString()
    )
    rows = sharded_df.collect()
    assert sorted((*row[:4], row.grown_shard) for row in rows) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in load_sample_rows(sample_dir)
    )
    sizes = shard_sizes(rows)
    assert set(sizes) == set(range(16))
    mean_shard_size = sum(sizes.values()) / 16
    max_doc_size = max(row.size for row in rows)
    assert all(abs(size - mean_shard_size) <= max_doc_size for size in sizes.values())


def test_only_oversized_groups_are_split_across_shards(spark):
    texts = [
        generate_prose(0, 20) if n % 3 == 0 else generate_prose(n // 3 + 1, 20)
        for n in range(6000)
    ]
    config = sharding.ShardingConfig(shards=8, samples_per_range=4)
    rows, repartitioned_rows = (
        sharding.assign_shards(
            make_corpus(spark, list(enumerate(texts)), num_partitions), config
        ).collect()
        for num_partitions in (2, 7)
    )
    assert sorted(rows) == sorted(repartitioned_rows)
    sizes = shard_sizes(rows)
    assert len(sizes) == 8 and max(sizes.values()) < 1.04 * min(sizes.values())
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shards_per_text.pop(texts[0]) >= 3
    assert set(shards_per_text.values()) == {1}


def test_shard_boundaries_are_within_one_range_of_exact_weighted_quantiles(spark):
    texts = [generate_prose(n, 5 + n % 20) for n in range(5000)]
    in_memory_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "text": texts})
    )
    config = sharding.ShardingConfig(shards=5, ranges_per_shard=32)
    rows = sharding.assign_shards(in_memory_df, config).collect()
    rows.sort(key=lambda row: xxhash.xxh64_intdigest(row.text.encode(), 42) ^ 1 << 63)
    assert [(row.shard, row.slot) for row in rows] == sorted(
        (row.shard, row.slot) for row in rows
    )
    end_offsets = list(accumulate(row.size for row in rows))
    for row, end_offset in zip(rows, end_offsets):
        assert (
            row.shard - 1 / 32
            <= 5 * end_offset / end_offsets[-1]
            <= row.shard + 1 + 1 / 32
        )


def test_shards_are_balanced_without_splitting_groups_that_fit(spark):
    group_ids = [n % 100 for n in range(4000)] + [100] * 450 + [101] * 300
    texts = [f"{n:040d}" for n in [*group_ids, *range(1000, 4250)]]
    rows = sharding.assign_shards(make_corpus(spark, list(enumerate(texts)))).collect()
    assert len({(row.text, row.shard) for row in rows}) == len(set(texts))
    sizes = shard_sizes(rows)
    assert len(sizes) == 16 and max(sizes.values()) < 1.04 * min(sizes.values())


@pytest.mark.parametrize("oversized", ["split", "whole", "refuse"])
def test_oversized_policy_applies_to_duplicate_rows_exceeding_shard_size(
    spark, oversized
):
    docs_df = make_corpus(
        spark, [(None, "hot!") if n % 3 == 0 else (n, f"{n:04d}") for n in range(3000)]
    )
    config = sharding.ShardingConfig(shards=8, oversized=oversized, ranges_per_shard=32)
    if oversized == "refuse":
        with pytest.raises(ValueError, match="larger than a shard"):
            sharding.assign_shards(docs_df, config)
        return
    rows = sharding.assign_shards(docs_df, config).collect()
    sizes = shard_sizes(rows)
    hot_key_shards = {row.shard for row in rows if row.doc_id is None}
    if oversized == "whole":
        assert [sizes.pop(shard) for shard in hot_key_shards] == [5000]
    assert max(sizes.values()) < 1.2 * min(sizes.values())


def test_edge_case_rows_are_assigned_slots_and_written_in_slot_order(spark, tmp_path):
    docs_df = make_corpus(spark, make_edge_case_rows() * 2, clashing=True).selectExpr(
        "*", "'old' AS shard"
    )
    sharded_df = sharding.assign_shards(docs_df, sharding.ShardingConfig(shards=3))
    assert sharded_df.columns == [*docs_df.columns[:-1], "size", "shard", "slot"]
    rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text, row.size) for row in rows) == Counter(
        (doc_id, text, len((text or "").encode()) + 1)
        for doc_id, text in make_edge_case_rows() * 2
    )
    sharding.write_shards(sharded_df, str(tmp_path / "out"))
    for shard in shard_sizes(rows):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(sum(row.shard == shard for row in rows)))


def test_empty_input_returns_no_shards(spark):
    assert sharding.assign_shards(make_corpus(spark, [])).collect() == []
