"""SentencePiece encoding via a lookup table of the corpus's distinct chunks, plus decoding.

Pieces never cross the next word's whitespace marker, so a text's token ids are the concatenated
ids of its marker-prefixed words, or chunks. Spark finds the distinct chunks across all texts,
segments each once, and joins the ids back to the positions where the chunks occur.

The join is split by frequency to avoid skew. The most frequent chunks would be hot keys, so they
are broadcast in a size-limited subset of the table and looked up map-side. The positions of all
other chunks go through a shuffle join with the table, and their ids are joined back to the
documents, which are shuffled as table row indices rather than as text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from tapelens.functions import exprs
from tapelens.llm import batches
from tapelens.llm.corpus import DOC_KEY, select_id_and_text, key_columns, text_or_empty
from tapelens.llm.piece_model import PieceModel
from tapelens.operators.joins import lookup_join
from tapelens.session import stored

BROADCAST_BYTES = 32 * batches.MIB

_CHUNK_COUNT_BUFFER_SIZE = 1_500_000
_ROW_TYPE = np.dtype("<i4")
_RARE_CHUNK = -1
_HASHED_BYTES = 32
_SLICE_BYTES = batches.MIB


@dataclass(frozen=True)
class ChunkTable:
    """Each distinct ``chunk`` of a corpus with its count ``n`` and its packed ``ids``."""

    rows: DataFrame
    model_path: str


def chunk_table(docs: DataFrame, model_path: str, text_col: str = "text") -> ChunkTable:
    """Count the chunks in all texts, segment each once, and persist them to the shared folder.

    Raises:
        ValueError: If the model's pieces can cross whitespace markers.
    """
    PieceModel(Path(model_path).read_bytes())
    model = _broadcast_model(model_path)

    def segment_chunks(chunks: pa.Array) -> pa.Array:
        return model().segment(chunks)

    texts = docs.select(text_or_empty(text_col).cast("binary"))
    partial_counts = texts.mapInArrow(
        partial(_count_chunks, model), "chunk binary, n long"
    )
    counts = partial_counts.groupBy("chunk").agg(F.sum("n").alias("n"))
    rows = counts.withColumn("ids", F.arrow_udf(segment_chunks, "binary")("chunk"))
    return ChunkTable(stored(rows, "chunk-table"), model_path)


def encode(
    docs: DataFrame,
    model_path: str,
    add_end: bool = True,
    broadcast_bytes: int = BROADCAST_BYTES,
    with_decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id and ``ids`` per input row, matching SentencePiece's output for the full text.

    Null or empty text produces only the EOS id. Rows with a null, shared or duplicate id are each
    encoded from their own text. Other columns are never read, and empty input produces no rows.
    ``broadcast_bytes`` limits the broadcast part of the table and never affects the token ids.
    ``with_decoded`` adds a ``decoded`` text column, avoiding a second round trip to Python.
    """
    table = chunk_table(docs, model_path, text_col)
    model = _broadcast_model(model_path)
    chunks, ids = _most_frequent_chunks(table, broadcast_bytes)
    common = batches.broadcast_per_worker(
        docs.sparkSession, _CommonChunks, chunks, ids, *_build_hash_index(chunks)
    )

    def extract_rare_chunks(texts: pa.Array) -> pa.Array:
        chunks, text_offsets = model().chunks(texts)
        rare_indices = np.flatnonzero(common().rows_of(chunks) == _RARE_CHUNK)
        return batches.list_array(
            chunks.take(rare_indices), np.searchsorted(rare_indices, text_offsets)
        )

    def encode_row_indices(texts: pa.Array) -> pa.Array:
        chunks, text_offsets = model().chunks(texts)
        rows_per_text = np.split(common().rows_of(chunks), text_offsets[1:-1])
        return pa.array(
            map(ZstdCompressor(level=1).compress, rows_per_text), pa.binary()
        )

    keyed_docs = select_id_and_text(docs, id_col, text_col).select("*", *key_columns())
    rare_chunks = F.posexplode(
        batches.map_texts("text", extract_rare_chunks, "array<binary>", _SLICE_BYTES)
    )
    positions = keyed_docs.select(*DOC_KEY, rare_chunks.alias("position", "chunk"))
    # Duplicate rows share a key and positions, which collect_set deduplicates. They cannot cause a
    # hot key, since a heavily duplicated row has only common chunks. The join spreads a document's
    # chunks across all tasks, so map-side aggregation before the shuffle would not help.
    rare_ids = (
        lookup_join(positions, table.rows.drop("n"), ["chunk"], "inner")
        .repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(*exprs("sort_array(collect_set(struct(position, ids))).ids AS rare_ids"))
    )
    row_indices = batches.map_texts(
        "text", encode_row_indices, "binary", _SLICE_BYTES
    ).alias("outline")
    joined = lookup_join(
        keyed_docs.select("doc_id", *DOC_KEY, row_indices),
        stored(rare_ids, "rare-ids"),
        DOC_KEY,
    )
    return joined.drop(*DOC_KEY).mapInArrow(
        partial(_assemble_documents, model, common, add_end, with_decoded),
        "doc_id long, ids array<int>" + ", decoded string" * with_decoded,
    )


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids as SentencePiece does; control ids produce no text.

    Null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
    """
    model = _broadcast_model(model_path)

    def decoded(id_lists: pa.Array) -> pa.Array:
        return model().decode(id_lists)

    return F.arrow_udf(decoded, "string")(ids)


def _broadcast_model(model_path: str) -> Callable[[], PieceModel]:
    spark = SparkSession.active()
    batches.limit_arrow_batch_size(spark)
    return batches.broadcast_per_worker(
        spark, PieceModel, Path(model_path).read_bytes()
    )


def _count_chunks(
    model: Callable[[], PieceModel], texts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
        counts = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
        totals = counts.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return totals.rename_columns(["chunk", "n"]).to_batches()

    buffer = []
    for batch in texts:
        slices = batches.iter_slices(batch[0], _SLICE_BYTES)
        chunks = pa.chunked_array(
            [model().chunks(batch[0][part])[0] for part in slices]
        )
        buffer.append(pc.value_counts(chunks))
        if sum(map(len, buffer)) >= _CHUNK_COUNT_BUFFER_SIZE:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)
        buffer.clear()
    # Release memory for the later stages, during which this worker is idle.
    pa.default_memory_pool().release_unused()


def _assemble_documents(
    model: Callable[[], PieceModel],
    common: Callable[[], "_CommonChunks"],
    add_end: bool,
    with_decoded: bool,
    patched: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build token ids from ``outline``: common-chunk row indices and ``rare_ids`` placeholders."""
    decompress = ZstdDecompressor().decompress
    for batch in patched:
        for docs in (
            batch[part]
            for part in batches.iter_slices(batch["outline"], _SLICE_BYTES // 4)
        ):
            rows = pa.array(map(decompress, docs["outline"].to_pylist()), pa.binary())
            ids, offsets = common().assemble(
                rows, docs["rare_ids"].flatten(), model().id_type
            )
            if add_end:
                ids = np.insert(ids, offsets[1:], model().end_id)
                offsets = offsets + np.arange(len(offsets))
            id_lists = batches.list_array(ids.astype(np.int32), offsets)
            decoded = {"decoded": model().decode(id_lists)} if with_decoded else {}
            yield pa.record_batch(
                {"doc_id": docs["doc_id"], "ids": id_lists, **decoded}
            )


def _most_frequent_chunks(table: ChunkTable, max_bytes: int) -> list[pa.Array]:
    """Return the chunks and token ids of the highest frequency bands that fit in ``max_bytes``."""
    # Counts within about 4% share a band, so there are only about a thousand bands.
    banded = table.rows.selectExpr("chunk", "ids", "floor(16 * log2(n)) AS band")
    band_sizes = banded.groupBy("band").agg(
        *exprs("sum(length(chunk) + length(ids) + 8)")
    )
    for band, size in sorted(band_sizes.collect(), reverse=True):
        max_bytes -= size
        if max_bytes < 0:
            banded = banded.filter(F.col("band") > band)
            break
    # Give more frequent chunks smaller row indices so that the outline column compresses well.
    frequent = banded.filter("band > 0").toArrow().sort_by([("band", "descending")])
    return [
        frequent[name].cast(pa.binary()).combine_chunks() for name in ("chunk", "ids")
    ]


def _hash_chunks(chunks: pa.Array) -> np.ndarray:
    weights = np.random.default_rng(0).integers(
        1 << 64, size=_HASHED_BYTES, dtype=np.uint64
    )
    data, offsets = batches.flat(chunks)
    lengths = np.minimum(np.diff(offsets), _HASHED_BYTES)
    chunk_idx, byte_idx = batches.expand_segments(lengths)
    terms = (data[offsets[chunk_idx] + byte_idx] + np.uint64(1)) * weights[byte_idx]
    return batches.sums(terms, batches.lengths_to_offsets(lengths))


def _build_hash_index(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk hashes in ascending order and their corresponding row indices."""
    slices = batches.iter_slices(chunks, _SLICE_BYTES // 4)
    hashes = np.concatenate([_hash_chunks(chunks[part]) for part in slices])
    rows = np.argsort(hashes, kind="stable").astype(_ROW_TYPE)
    return hashes[rows], rows


class _CommonChunks:
    """The broadcast part of the chunk table, with a sorted hash index for vectorized lookups."""

    def __init__(
        self, chunks: pa.Array, ids: pa.Array, hashes: np.ndarray, rows: np.ndarray
    ) -> None:
        self._chunks = chunks
        self._ids = ids
        self._hashes = hashes
        self._rows = rows

    def rows_of(self, chunks: pa.Array) -> np.ndarray:
        """Return each chunk's row index. Misses caused by hash collisions fall back to the join."""
        if not len(self._hashes):
            return np.full(len(chunks), _RARE_CHUNK, _ROW_TYPE)
        encoded = chunks.dictionary_encode()
        # Searching in ascending order improves CPU cache locality.
        hashes, inverse = np.unique(
            _hash_chunks(encoded.dictionary), return_inverse=True
        )
        rows = self._rows[np.searchsorted(self._hashes[:-1], hashes)][inverse]
        is_match = pc.equal(self._chunks.take(rows), encoded.dictionary).to_numpy(False)
        return np.where(is_match, rows, _RARE_CHUNK).astype(_ROW_TYPE)[
            encoded.indices.to_numpy()
        ]

    def assemble(
        self, packed_rows: pa.Array, rare_ids: pa.Array, id_type: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, filling placeholders from ``rare_ids``."""
        data, text_offsets = batches.flat(packed_rows)
        rows = data.view(_ROW_TYPE)
        is_rare = rows == _RARE_CHUNK
        common_ids = self._ids.take(pa.array(rows, mask=is_rare))
        ids, offsets = batches.flat(
            pc.replace_with_mask(common_ids, is_rare, rare_ids.cast("binary"))
        )
        return (
            ids.view(id_type),
            offsets[text_offsets // _ROW_TYPE.itemsize] // id_type.itemsize,
        )
