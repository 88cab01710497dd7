"""Store token ids in length-delimited record files, with an offset index for random access.

A record is framed as follows, with all numbers in little-endian order::

    uint64 payload length | uint32 checksum of the length | payload | uint32 checksum of the payload

The payload is an int64 document id, a byte that is 0 if the id is null, a byte with the token id
width (2 if the vocabulary allows it, else 4), and the token ids. Checksums are masked CRC-32s.

``PATH/data`` holds the record files, whose names sort in record order.
``PATH/index`` is a Parquet table with one row per record. It is written last, so a folder
without it is incomplete. ``PATH`` is resolved as in Spark, so a path without a scheme is on the
default file system. Tasks access it through ``pyarrow.fs``, and write only if they can see the
marker file created by the driver.
"""

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapelens.llm import batches
from tapelens.llm.corpus import DOC_KEY, select_id_and_text, key_columns
from tapelens.llm.tokens import ID_TYPE, DocumentEncoder, broadcast_encoder
from tapelens.operators.joins import lookup_join
from tapelens.session import stored
from tapelens.sources.files import Folder

_HEADER_FORMAT = "<q?B"
_MASK_DELTA = 0xA282EAD8
_READ_BYTES = 4 * batches.MIB
_SHARED_FS_MARKER = "_shared"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {
    **{
        scheme: scheme
        for scheme in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
    },
    **dict.fromkeys(("s3a", "s3n"), "s3"),
}

_FILE_INDEX_SCHEMA = "doc_id long, file string, record long, start long, n_tokens long, offset long, size long"
_RECORDS_SCHEMA = "doc_id long, record long, start long, ids binary"


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32, rotated and offset to stay reliable on data with embedded checksums."""
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    payload = (
        struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, ids.itemsize)
        + ids.tobytes()
    )
    length = struct.pack("<Q", len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def decode_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Return a record's document id and token ids. Raises ``ValueError`` if it is corrupt."""
    length = record[:8]
    length_crc = record[8:12]
    payload = record[12:-4]
    payload_crc = record[-4:]
    if length_crc != masked_checksum(length) or length != struct.pack(
        "<Q", len(payload)
    ):
        raise ValueError("the length of a record is damaged")
    if payload_crc != masked_checksum(payload):
        raise ValueError("the payload of a record is damaged")
    doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT))
    return doc_id if has_id else None, ids


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write one record per row (its token ids, then ``end_id``) in ascending document id order.

    Each range partition is written by one task to one file, which is renamed only once complete,
    so task retries are safe. Null or empty text produces just ``end_id``. Null ids sort last,
    rows that share an id are ordered by text hash, and duplicate rows are all written.
    Empty input produces an empty index, and other columns are never read. ``path`` must not exist
    yet; a path that Arrow cannot open is rejected before any job starts.
    """
    spark = docs.sparkSession
    if (output_dir := Folder(spark, path)).exists():
        raise FileExistsError(path)
    uri = arrow_uri(*output_dir.location())
    output_dir.write_bytes(_SHARED_FS_MARKER, b"")
    _resolve_data_folder(uri, marked=True)
    keyed_docs = select_id_and_text(docs, id_col, text_col).select("*", *key_columns())
    sorted_docs = keyed_docs.repartitionByRange(*DOC_KEY).sortWithinPartitions(*DOC_KEY)
    write_partition = partial(
        _write_file, broadcast_encoder(spark, tokenizer_path, end_id), uri
    )
    file_index = sorted_docs.selectExpr("doc_id", "binary(text) AS text").mapInArrow(
        write_partition, _FILE_INDEX_SCHEMA
    )
    _apply_global_offsets(stored(file_index, "file-index")).write.parquet(
        f"{path}/index"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: doc_id, file, record number, token offset and count, byte offset and size."""
    return spark.read.schema(_FILE_INDEX_SCHEMA).parquet(f"{path}/index")


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records via ``fetch_records``, in write order or shuffled by ``shuffle_seed``."""
    shuffle_keys = (
        [] if shuffle_seed is None else [F.xxhash64(F.lit(shuffle_seed), "record")]
    )
    # The index is far smaller than the record data, so its size must not determine parallelism.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = read_index(spark, path).repartitionByRange(
        num_partitions, *shuffle_keys, "record"
    )
    return fetch_records(entries.sortWithinPartitions(*shuffle_keys, "record"), path)


def fetch_records(entries: DataFrame, path: str) -> DataFrame:
    """Read and validate the records for the given index entries, preserving their order.

    Returns doc_id, record, start and ids, with ids packed as little-endian uint32 values.
    """
    locations = entries.select("file", "record", "start", "offset", "size")
    uri = arrow_uri(*Folder(entries.sparkSession, path).location())
    return locations.mapInArrow(partial(_fetch_batches, uri), _RECORDS_SCHEMA)


def arrow_uri(scheme: str, authority: str, path: str) -> str:
    """Convert a fully qualified Hadoop location to an Arrow URI."""
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"tasks cannot open record files on a file system of the kind {scheme}"
        )
    return f"{_ARROW_SCHEMES[scheme]}://{authority}{quote(path)}"


def _resolve_data_folder(uri: str, marked: bool = False) -> tuple[fs.FileSystem, str]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    if marked and not filesystem.get_file_info(f"{root}/{_SHARED_FS_MARKER}").is_file:
        raise OSError(f"{uri} is not the same folder here as it is to Spark's driver")
    return filesystem, f"{root}/data"


def _write_file(
    encoder: Callable[[], DocumentEncoder], uri: str, docs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(docs, None)) is None:
        return
    filesystem, folder = _resolve_data_folder(uri, marked=True)
    filesystem.create_dir(folder)
    file_name = f"tokens-{TaskContext.get().partitionId():08d}.records"
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    id_type = np.dtype("<u2") if encoder().largest_id < 1 << 16 else ID_TYPE
    records_written = tokens_written = 0
    with filesystem.open_output_stream(temp_path) as file:
        for batch in chain([first_batch], docs):
            ids, token_offsets = encoder()(batch["text"])
            ids_per_doc = np.split(ids.astype(id_type), token_offsets[1:-1])
            frames = list(map(frame, batch["doc_id"].to_pylist(), ids_per_doc))
            byte_offsets = file.tell() + batches.lengths_to_offsets(
                np.fromiter(map(len, frames), np.int64)
            )
            file.write(b"".join(frames))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(file_name, len(frames)),
                    "record": records_written + np.arange(len(frames)),
                    "start": tokens_written + token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                    "offset": byte_offsets[:-1],
                    "size": np.diff(byte_offsets),
                }
            )
            records_written, tokens_written = records_written + len(
                frames
            ), tokens_written + len(ids)
    filesystem.move(temp_path, f"{folder}/{file_name}")


def _apply_global_offsets(index: DataFrame) -> DataFrame:
    """Make per-file ``record`` and ``start`` values global. The window has one row per file."""
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    file_totals = index.groupBy("file").agg(
        F.count("*").alias("n"), F.sum("n_tokens").alias("ids")
    )
    file_offsets = file_totals.select(
        "file",
        F.coalesce(F.sum("n").over(preceding_files), F.lit(0)).alias("records_before"),
        F.coalesce(F.sum("ids").over(preceding_files), F.lit(0)).alias("ids_before"),
    )
    global_cols = {
        "record": F.expr("record + records_before"),
        "start": F.expr("start + ids_before"),
    }
    return (
        lookup_join(index, file_offsets, ["file"])
        .withColumns(global_cols)
        .select(index.columns)
    )


def _fetch_batches(
    uri: str, entries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_data_folder(uri)
    for batch in entries:
        slice_ids = np.cumsum(batch["size"].to_numpy()) // _READ_BYTES
        bounds = [
            *np.flatnonzero(batches.run_start_mask(slice_ids)).tolist(),
            len(batch),
        ]
        for sub_batch in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
            doc_ids = [None] * len(sub_batch)
            ids = [b""] * len(sub_batch)
            columns = (
                sub_batch[name].to_pylist() for name in ("file", "offset", "size")
            )
            locations = sorted(zip(*columns, range(len(sub_batch))))
            for name, file_entries in groupby(locations, key=lambda entry: entry[0]):
                with filesystem.open_input_file(f"{folder}/{name}") as file:
                    for _, offset, size, row_idx in file_entries:
                        doc_ids[row_idx], token_ids = decode_record(
                            file.read_at(size, offset)
                        )
                        ids[row_idx] = token_ids.astype(ID_TYPE).tobytes()
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "record": sub_batch["record"],
                    "start": sub_batch["start"],
                    "ids": pa.array(ids, pa.binary()),
                }
            )
