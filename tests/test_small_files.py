"""Tests for tables partitioned by symbol, using fake symbols that are edge cases in paths."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from tapelens.ingest.compaction import compact_bronze
from tapelens.ingest.queries import bronze_ingest
from tapelens.ingest.quotes import parse_quotes
from tapelens.sources.small_files import write_files
from tapelens.sources.table import Table
from tests.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.rows import NOW, at, collect_column, make_df, quote

SYMBOLS = [
    "AAA",
    "aaa",
    "007",
    " ",
    "É/X",
    "{C} *%",
    "%41",
    "a=b+c",
    "..",
    "_x",
    "\t#'?\\^",
]


@pytest.fixture
def quotes(spark):
    messages = [quote(n, NOW, symbol=symbol) for n, symbol in enumerate(SYMBOLS)]
    messages.append(quote(99, at("1500-01-01 03:00"), None, NOW, sector=None))
    return parse_quotes(make_df(spark, "quote_messages", messages))


def test_task_and_spark_writers_produce_compatible_partition_layouts(
    lake, quotes, monkeypatch
):
    lake.bronze(symbol_folders=True).append(quotes)
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_disk_root", None)
        lake.bronze().append(quotes)
    first_layout, second_layout = (
        {file.parent.relative_to(write_dir) for file in write_dir.rglob("*.parquet")}
        for write_dir in Path(lake.bronze().path).glob("write=*")
    )
    assert first_layout == second_layout and len(first_layout) == len(SYMBOLS) + 1
    for bronze_df in (lake.bronze().read(), lake.bronze().sweep()):
        assert_same_rows(
            rows_of(bronze_df.drop("quote_date", "quote_hour")), rows_of(quotes) * 2
        )


def test_multi_batch_partition_is_written_as_one_file_even_on_task_retry(
    spark, tmp_path
):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "id", "IF(id < 3, 'a', 'b') AS name"
    )
    for _ in range(2):
        write_files(df, str(tmp_path), ["name"])
    assert sum(file.is_file() for file in tmp_path.rglob("*")) == 2
    counts = spark.read.parquet(str(tmp_path)).groupBy("name").count()
    assert dict(counts.collect()) == {"a": 3, "b": 199_997}


def test_bronze_ingest_does_not_list_symbol_partitions_on_driver(spark, odd_dir):
    ingested_df = bronze_ingest(spark, str(odd_dir))
    assert ingested_df.inputFiles() == []
    assert_matches_sql("bronze_ingest", ingested_df, odd_dir)


def test_compaction_lists_and_reads_symbol_partitions_on_executors(
    lake, quotes, monkeypatch
):
    lake.bronze(symbol_folders=True).append(quotes)
    lake.bronze().append(quotes.filter("message_id < 6"))
    monkeypatch.delattr(DataFrameReader, "load")
    stats_df = compact_bronze(lake.bronze())
    assert (
        collect_column(stats_df, "files_before")
        == collect_column(stats_df, "quote_count")
        == [1] * 6 + [2] * 6
    )
    assert set(collect_column(stats_df, "files_after")) == {1}
