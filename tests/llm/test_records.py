import struct
import zlib
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tapelens.llm import queries, records
from tapelens.llm.tokens import DocumentEncoder, read_tokenizer_json
from tapelens.session import default_settings
from tests.llm.corpora import (
    make_corpus,
    nulls_last,
    make_edge_case_rows,
    load_sample_rows,
)


@pytest.fixture(scope="module")
def odd_path(spark, tmp_path_factory, byte_tokenizer_path):
    path = tmp_path_factory.mktemp("records") / "odd"
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        records.write_records(
            make_corpus(spark, make_edge_case_rows(), clashing=True),
            str(path),
            byte_tokenizer_path,
            2,
        )
    return path


def test_sample_data_round_trips_through_record_files(spark, sample_dir, library_ids):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_rows(sample_dir)):
        ids = np.array(library_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_records(spark, sample_dir).collect()) == expected


def test_edge_case_rows_round_trip_in_doc_id_order(spark, odd_path, library_ids):
    rows = records.read_records(spark, str(odd_path)).collect()
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in make_edge_case_rows()), key=nulls_last
    )
    assert [row.record for row in rows] == list(range(len(rows)))
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) // 4 for row in rows[:-1]),
    ]
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )
    assert actual == Counter(
        (doc_id, *library_ids(text)) for doc_id, text in make_edge_case_rows()
    )


def test_record_files_are_readable_without_index(spark, odd_path):
    files = sorted((odd_path / "data").iterdir())
    scanned_entries = []
    for file in files:
        data, offset = file.read_bytes(), 0
        while offset < len(data):
            size = 16 + struct.unpack_from("<Q", data, offset)[0]
            scanned_entries.append(
                (
                    records.decode_record(data[offset : offset + size])[0],
                    file.name,
                    offset,
                    size,
                )
            )
            offset += size
    index_df = records.read_index(spark, str(odd_path)).orderBy("record")
    assert (
        index_df.select("doc_id", "file", "offset", "size").collect() == scanned_entries
    )
    assert len(files) > 1


def test_task_writes_are_atomic_and_idempotent(
    tmp_path, byte_tokenizer_path, monkeypatch
):
    monkeypatch.setattr(
        records.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 3)
    )
    encoder = DocumentEncoder(read_tokenizer_json(byte_tokenizer_path), 2)
    batches = [
        pa.record_batch({"doc_id": [n], "text": [b"some words"]}) for n in range(3)
    ]
    (tmp_path / "_shared").touch()

    def start_task_attempt():
        return records._write_file(lambda: encoder, str(tmp_path), iter(batches))

    next(start_task_attempt())
    assert not list(tmp_path.glob("data/*.records"))
    index = list(start_task_attempt())
    retry_index = list(start_task_attempt())
    [file] = tmp_path.glob("data/*.records")
    assert index == retry_index and file.stat().st_size == sum(
        batch["size"][0].as_py() for batch in index
    )


def test_seeded_shuffle_is_deterministic_and_preserves_records(spark, odd_path):
    unshuffled, shuffled, same_seed, other_seed = (
        records.read_records(spark, str(odd_path), seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert unshuffled != shuffled == same_seed != other_seed
    assert sorted(shuffled, key=lambda row: row.record) == unshuffled


@pytest.mark.parametrize("id_type", ["<u2", "<u4"])
def test_decode_rejects_corrupted_or_truncated_records(id_type):
    record = records.frame(-5, np.array([0, 65_535, 2], id_type))
    doc_id, ids = records.decode_record(record)
    assert (doc_id, ids.tolist()) == (-5, [0, 65_535, 2])
    for pos, byte in enumerate(record):
        # Simulate a truncation and a bit flip at each byte position.
        for corrupted in (
            record[:pos],
            record[:pos] + bytes([byte ^ 1]) + record[pos + 1 :],
        ):
            with pytest.raises(ValueError, match="damaged"):
                records.decode_record(corrupted)


def test_masked_checksum_rotates_and_offsets_crc():
    # The CRC-32 of these digits is 0xCBF43926.
    assert records.masked_checksum(b"123456789") == struct.pack("<I", 0x14D082C0)


def test_empty_input_writes_no_records_and_overwrite_is_rejected(
    spark, tmp_path, byte_tokenizer_path
):
    path = str(tmp_path / "empty")
    records.write_records(make_corpus(spark, []), path, byte_tokenizer_path, 2)
    assert records.read_records(spark, path).collect() == []
    with pytest.raises(FileExistsError):
        records.write_records(make_corpus(spark, []), path, byte_tokenizer_path, 2)


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_path_with_spaces_resolves_identically_in_tasks_and_spark(
    spark, tmp_path, byte_tokenizer_path, prefix
):
    output_dir = tmp_path / "a b%20c"
    records.write_records(
        make_corpus(spark, [(1, "a")], 1),
        f"{prefix}{output_dir}",
        byte_tokenizer_path,
        2,
    )
    assert len(list(output_dir.glob("data/*.records"))) == 1
    assert records.read_records(spark, str(output_dir)).count() == 1


def test_uri_schemes_are_mapped_or_rejected_and_tasks_require_shared_storage(tmp_path):
    assert records.arrow_uri("s3a", "bucket", "/a b") == "s3://bucket/a%20b"
    assert (
        records.arrow_uri("hdfs", "host:8020", "/shared") == "hdfs://host:8020/shared"
    )
    with pytest.raises(ValueError, match="cannot open"):
        records.arrow_uri("webhdfs", "host", "/shared")
    batch = pa.record_batch({"doc_id": [1], "text": [b"a"]})
    with pytest.raises(OSError, match="not the same folder"):
        next(records._write_file(None, tmp_path.as_uri(), iter([batch])))
