"""Bin-pack documents into fixed-length training sequences, splitting only oversized documents.

``split_into_pieces`` tokenizes and splits the documents, ``pack_pieces`` assigns each piece a
sequence and offset, and ``assemble_sequences`` concatenates the pieces of each sequence. Token ids
are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.llm import batches
from tapelens.llm.bin_completion import solve_bin_packing
from tapelens.llm.corpus import select_id_and_text, row_struct
from tapelens.llm.tokens import DocumentEncoder, broadcast_encoder
from tapelens.session import stored

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "serial long, sequence_id long, offset long"
_MIN_SEARCH_STEPS = 100_000


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and search budget for bin packing.

    Pieces are hash-partitioned into groups of about ``group_size``, so groups have similar length
    distributions regardless of corpus order. Each group is packed by a single task. The search has
    a budget of ``steps_per_piece`` steps per piece and returns the best complete packing found.
    """

    capacity: int = 1024
    group_size: int = 24_576
    steps_per_piece: int = 30

    def __post_init__(self) -> None:
        if min(self.capacity, self.group_size) < 1:
            raise ValueError("capacity and group size must be positive")


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    rules: PackingConfig = PackingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and return doc_id, piece, start, length and ids.

    A document that fits in a sequence yields one piece. Longer documents are split into
    full-capacity pieces, with any remainder in the first piece. Null or empty text yields only the
    end id. Each row is treated as a separate document, including duplicates and rows with null ids.
    Other columns are not read, and empty input yields no pieces.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "text", F.col("text").cast("binary")
    )
    return texts.mapInArrow(
        partial(_encode_and_split, encoder, rules.capacity), _PIECES_SCHEMA
    )


def pack_pieces(pieces: DataFrame, rules: PackingConfig = PackingConfig()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, piece and length.

    Each group is packed by bin completion, starting from best-fit decreasing. All rows, including
    duplicates, are placed contiguously from offset 0. Existing ``sequence_id`` and ``offset``
    columns are overwritten; other columns pass through. Empty input yields no rows. A length below
    1 or above the capacity raises an error.
    """
    indexed = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("serial"),
        F.xxhash64("doc_id", "piece", "length").alias("lot"),
        "length",
        row_struct(),
    )
    # Materialize to make serial a stable join key, so the solver needs only lengths, not full rows.
    indexed = stored(indexed, "pieces")
    num_groups = max(1, -(-indexed.count() // rules.group_size))
    with_group = indexed.drop("row").withColumn(
        "group", F.pmod("lot", F.lit(num_groups))
    )

    def pack_group(group: pa.Table) -> pa.Table:
        sort_keys = [(column, "ascending") for column in ("length", "lot", "serial")]
        return _pack_group(group.sort_by(sort_keys), rules)

    # Groups are small but CPU-intensive, so data size must not determine the partition count.
    num_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placements = (
        with_group.repartition(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )
    return indexed.join(placements, "serial").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ids, plus doc_ids and offsets for attention masks."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _encode_and_split(
    encoder: Callable[[], DocumentEncoder],
    capacity: int,
    docs: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in docs:
        ids, offsets = encoder()(batch["text"])
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_idx, piece_idx = batches.expand_segments(piece_counts)
        end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        length = np.minimum(end, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": batches.binary_array(ids, batches.lengths_to_offsets(length)),
            }
        )


def _pack_group(group: pa.Table, rules: PackingConfig) -> pa.Table:
    """Assign each row a sequence id and offset. The group must be sorted by length."""
    lengths = group["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > rules.capacity:
        raise ValueError(f"the length of a piece must be from 1 to {rules.capacity}")
    counts = np.bincount(lengths, minlength=rules.capacity + 1).tolist()
    bins = solve_bin_packing(
        counts, _MIN_SEARCH_STEPS + rules.steps_per_piece * len(lengths)
    )

    packed_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_idx, rank = batches.expand_segments(np.fromiter(map(len, bins), np.int64))
    global_offsets = batches.lengths_to_offsets(packed_lengths)[:-1]
    offset = global_offsets - global_offsets[np.arange(len(packed_lengths)) - rank]
    length_order = np.argsort(packed_lengths, kind="stable")
    sequence_id = group["group"][0].as_py() << 32 | bin_idx[length_order]
    return pa.table(
        {
            "serial": group["serial"],
            "sequence_id": sequence_id,
            "offset": offset[length_order],
        }
    )
