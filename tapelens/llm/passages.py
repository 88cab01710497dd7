"""Deduplicate passages across a corpus using merged Burrows-Wheeler transforms (BWTs).

A byte is removed if it lies in a window of ``width`` bytes that also occurs earlier: in a document
with a smaller id, or at a lower offset in the same document. A single corpus-wide BWT would shuffle
every byte on each refinement pass, so windows are first partitioned into buckets by anchor.
Identical windows always share a bucket, and each bucket fits in one task:

1. Count the anchors. A run of windows with a unique anchor cannot be a duplicate and is kept.
2. Extract all other runs as strings and deduplicate them, keeping the earliest position. Runs with
   a skewed anchor, such as a very common phrase, are split again using longer anchors.
3. Build a BWT for each shard of each bucket, in a separate task.
4. Merge each bucket's BWTs by interleave refinement. Adjacent rows with a common prefix of
   ``width`` bytes form an interval of duplicates, whose earliest window is the first occurrence.
5. Remove from each document the bytes covered by any window that is not a first occurrence.

Hashes are used for partitioning, never to confirm a match, so the result is exact. Full texts are
never shuffled or hashed twice: they are stored in blocks with their runs, and the results of steps
1 and 4 are shuffled to those blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import compress, decompress

from tapelens.llm import batches, bwt
from tapelens.llm.anchors import find_runs
from tapelens.llm.corpus import DOC_KEY, select_id_and_text, key_columns
from tapelens.operators.joins import lookup_join
from tapelens.session import stored, materialize_bucketed

_POSITION_COLUMNS = (*DOC_KEY, "start")
_BLOCKS_SCHEMA = """block long, row int, doc_id long, id_key long, text_key long, text binary,
    first_run int, windows array<int>, anchor array<long>, occurrences array<byte>"""
_STRINGS_SCHEMA = "id_key long, text_key long, start long, anchor long, string binary"
_SHARD_SCHEMA = """bucket long, symbols binary, id_key array<long>, text_key array<long>,
    start array<long>, length array<long>"""
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# Per-row overhead, which bounds the size of a block even when all its texts are empty.
_ROW_BYTES = 64


@dataclass(frozen=True)
class PassageDedupConfig:
    """Minimum duplicate length in bytes (``width``), plus settings that affect only performance.

    Each merge processes about ``bucket_bytes`` from ``shards`` BWTs. An anchor is considered skewed
    if more than ``crowd`` distinct strings share it. A task holds ``block_bytes`` of text, plus one
    document.
    """

    width: int = 100
    bucket_bytes: int = 1 << 19
    shards: int = 4
    crowd: int = 1024
    block_bytes: int = 8 * batches.MIB

    def __post_init__(self) -> None:
        if (
            min(
                self.width, self.bucket_bytes, self.shards, self.crowd, self.block_bytes
            )
            < 1
        ):
            raise ValueError("all sizes must be positive")

    def anchor_widths(self) -> list[int]:
        """Return ascending anchor widths up to ``width``, where only equal windows share an anchor."""
        return sorted(
            {max(1, self.width * percent // 100) for percent in (32, 72, 92, 100)}
        )


def remove_repeated_passages(
    docs: DataFrame,
    rules: PassageDedupConfig = PassageDedupConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, n_bytes, maximal ``removed`` spans and the ``kept`` bytes for each input row.

    Spans are UTF-8 byte offsets and may end mid-character. Windows are matched against the original
    input and never cross documents, so nothing is removed from null, empty or short texts. Null ids
    sort last, and different texts with the same id are ordered by hash. Duplicate rows count as one
    document, and each receives the same result. Other columns are not read, and empty input yields
    no rows.
    """
    blocks = _materialize_blocks(select_id_and_text(docs, id_col, text_col), rules)
    unique_bitmaps = _unique_run_bitmaps(blocks)

    def extract_runs(block: pa.Table, annotations: pa.Table) -> pa.Table:
        return _extract_shared_runs(_sort_block(block), annotations, rules.width)

    def remove_duplicates(block: pa.Table, annotations: pa.Table) -> pa.Table:
        return _remove_repeats(_sort_block(block), annotations, rules.width)

    texts = blocks.select(
        "block", "row", *DOC_KEY, "text", "windows", "anchor"
    ).groupBy("block")
    shared_runs = texts.cogroup(unique_bitmaps.groupBy("block")).applyInArrow(
        extract_runs, _STRINGS_SCHEMA
    )
    shards = _build_shard_bwts(_deduplicate_strings(shared_runs, rules), rules)
    first_occurrences = _first_occurrence_windows(shards, rules.width)
    block_occurrences = lookup_join(
        blocks.select("block", "row", *DOC_KEY), first_occurrences, DOC_KEY, "inner"
    ).drop(*DOC_KEY)
    annotations = stored(block_occurrences, "original-windows").unionByName(
        unique_bitmaps, allowMissingColumns=True
    )
    texts = blocks.select("block", "row", "doc_id", "text", "windows").groupBy("block")
    return texts.cogroup(annotations.groupBy("block")).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


def _materialize_blocks(docs: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Materialize texts and runs bucketed by ``block``. Row and run indices start at 0 per block."""
    batches.limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        "doc_id",
        *key_columns(),
        F.col("text").cast("binary"),
        F.spark_partition_id().alias("task"),
    )
    return materialize_bucketed(
        texts.mapInArrow(partial(_assign_blocks, rules), _BLOCKS_SCHEMA),
        "block",
        "texts",
    )


def _unique_run_bitmaps(blocks: DataFrame) -> DataFrame:
    """Return one bitmap per block, marking the runs whose anchor occurs only once in the corpus."""

    def build_bitmaps(run_lists: pa.Array) -> pa.Array:
        masks = (
            np.bincount(run_indices.values.to_numpy()) > 0 for run_indices in run_lists
        )
        return pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())

    runs = blocks.selectExpr(
        "block", "first_run", "posexplode(arrays_zip(anchor, occurrences))"
    )
    anchors = runs.groupBy("col.anchor").agg(
        F.sum("col.occurrences").alias("occurrences"),
        F.min("block").alias("block"),
        F.min(F.expr("first_run + pos")).alias("run"),
    )
    unique_runs = anchors.filter("occurrences = 1").groupBy("block")
    unique_runs = unique_runs.agg(F.collect_list("run").alias("runs"))
    bitmap = F.arrow_udf(build_bitmaps, "binary")("runs").alias("unique")
    return stored(unique_runs.select("block", bitmap), "unique-runs")


def _deduplicate_strings(strings: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Keep the earliest occurrence of each string, re-splitting strings with skewed anchors."""
    unskewed_dfs = []
    for next_anchor_width in [*rules.anchor_widths()[1:], None]:
        earliest = strings.groupBy("anchor", "string").agg(
            F.min(F.struct(*_POSITION_COLUMNS)).alias("place")
        )
        strings = stored(
            earliest.select("place.*", "anchor", "string"), "shared-strings"
        )
        if next_anchor_width is None:
            break
        anchor_counts = strings.groupBy("anchor").count()
        skewed_anchors = stored(
            anchor_counts.filter(F.col("count") > rules.crowd), "crowded-anchors"
        )
        if skewed_anchors.isEmpty():
            break
        unskewed_dfs.append(strings.join(skewed_anchors, "anchor", "left_anti"))
        skewed_strings = strings.join(skewed_anchors, "anchor", "left_semi")
        strings = skewed_strings.mapInArrow(
            partial(_resplit_strings, rules.width, next_anchor_width), _STRINGS_SCHEMA
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, strings)


def _build_shard_bwts(strings: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Build one BWT row per (bucket, shard). Hashing spreads strings regardless of id distribution."""
    total_bytes = strings.agg(F.sum(F.length("string"))).first()[0] or 0
    sharded = strings.selectExpr(
        "* EXCEPT (anchor)",
        f"pmod(xxhash64(anchor), {total_bytes // rules.bucket_bytes + 1}L) AS bucket",
        f"pmod(xxhash64({', '.join(_POSITION_COLUMNS)}), {rules.shards}) AS shard",
    )
    return sharded.groupBy("bucket", "shard").applyInArrow(
        _transform_shard, _SHARD_SCHEMA
    )


def _first_occurrence_windows(shards: DataFrame, width: int) -> DataFrame:
    """Return, per document, the start offset ranges of the shards' first-occurrence windows."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        return _merge_bucket(bucket, width)

    ranges = shards.groupBy("bucket").applyInArrow(
        merge_bucket, "id_key long, text_key long, start long, end long"
    )
    first_occurrences = F.collect_list(F.struct("start", "end")).alias("originals")
    # A document's ranges are spread across all buckets, so map-side aggregation would gain little.
    return ranges.repartition(*DOC_KEY).groupBy(*DOC_KEY).agg(first_occurrences)


def _transform_shard(strings: pa.Table) -> pa.Table:
    batches.reuse_freed_memory()
    data, offsets = batches.flat(strings["string"].combine_chunks())
    list_columns = {
        name: strings[name].combine_chunks() for name in _POSITION_COLUMNS
    } | {"length": np.diff(offsets)}
    return pa.table(
        {
            "bucket": strings["bucket"][:1],
            "symbols": [compress(bwt.transform(data, offsets), 1)],
        }
        | {
            name: batches.list_array(values, [0, len(strings)])
            for name, values in list_columns.items()
        }
    )


def _merge_bucket(shards: pa.Table, width: int) -> pa.Table:
    batches.reuse_freed_memory()
    id_key, text_key, start, length = (
        pc.list_flatten(shards[name]).to_numpy()
        for name in (*_POSITION_COLUMNS, "length")
    )
    transforms = map(decompress, shards["symbols"].to_pylist())
    merged = bwt.merge(
        [np.frombuffer(symbols, np.uint8) for symbols in transforms], width
    )
    string_idx, offset = merged.locate(length)
    window_rows = np.flatnonzero(offset + width <= length[string_idx])
    string_idx = string_idx[window_rows]
    offset = offset[window_rows]

    doc_order = np.lexsort((text_key, id_key))
    is_new_doc = batches.run_start_mask(id_key[doc_order]) | batches.run_start_mask(
        text_key[doc_order]
    )
    doc_rank = np.empty(len(start), np.int64)
    doc_rank[doc_order] = np.cumsum(is_new_doc) - 1
    positions = (doc_rank << 32 | start)[string_idx] + offset

    interval_starts = np.flatnonzero(merged.common_prefix[window_rows] < width)
    first_occurrences = np.sort(np.minimum.reduceat(positions, interval_starts))
    range_start, range_end = _merge_ranges(first_occurrences, first_occurrences + 1)
    key_idx = doc_order[is_new_doc][range_start >> 32]
    return pa.table(
        {
            "id_key": id_key[key_idx],
            "text_key": text_key[key_idx],
            "start": range_start & 0xFFFFFFFF,
            "end": range_end & 0xFFFFFFFF,
        }
    )


def _merge_ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping ranges. The input must be sorted in ascending order."""
    is_new_range = np.ones(len(start), bool)
    is_new_range[1:] = start[1:] > end[:-1]
    return start[is_new_range], end[np.roll(is_new_range, -1)]


def _assign_blocks(
    rules: PassageDedupConfig, docs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each text in a partition to the block containing its first byte, and find its runs."""
    byte_offset = 0
    current_block = 0
    row_offset = 0
    run_offset = 0
    for batch in filter(len, docs):
        sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        starts = byte_offset + batches.lengths_to_offsets(sizes)
        byte_offset = starts[-1]
        block_slices = np.unique(
            starts[:-1] // rules.block_bytes, return_index=True, return_counts=True
        )
        for block_idx, first_row, num_rows in np.transpose(block_slices).tolist():
            if block_idx != current_block:
                current_block = block_idx
                row_offset = 0
                run_offset = 0
            texts = batch.slice(first_row, num_rows)
            runs = find_runs(texts["text"], rules.width, rules.anchor_widths()[0])
            list_offsets = np.searchsorted(runs.text, np.arange(num_rows + 1))
            yield pa.record_batch(
                {
                    "block": np.full(
                        num_rows, texts["task"][0].as_py() << 32 | current_block
                    ),
                    "row": np.arange(row_offset, row_offset + num_rows, dtype=np.int32),
                    **{name: texts[name] for name in ("doc_id", *DOC_KEY, "text")},
                    "first_run": (run_offset + list_offsets[:-1]).astype(np.int32),
                    "windows": batches.list_array(
                        runs.windows.astype(np.int32), list_offsets
                    ),
                    "anchor": batches.list_array(runs.anchor, list_offsets),
                    "occurrences": batches.list_array(
                        runs.occurrences.astype(np.int8), list_offsets
                    ),
                }
            )
            row_offset = row_offset + num_rows
            run_offset = run_offset + len(runs.text)


def _sort_block(block: pa.Table) -> pa.RecordBatch:
    return pa.concat_batches(block.sort_by("row").to_batches())


def _find_shared_runs(
    block: pa.RecordBatch, annotations: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the indices, rows, start offsets and window counts of runs not in the unique bitmap."""
    window_counts = block["windows"].flatten().to_numpy()
    row, rank = batches.expand_segments(block["windows"].value_lengths().to_numpy())
    offsets = batches.lengths_to_offsets(window_counts)
    bitmap = np.frombuffer(
        b"".join(annotations["unique"].drop_null().to_pylist()), np.uint8
    )
    shared_idx = np.delete(
        np.arange(len(window_counts)), np.flatnonzero(np.unpackbits(bitmap))
    )
    return (
        shared_idx,
        row[shared_idx],
        offsets[shared_idx] - offsets[shared_idx - rank[shared_idx]],
        window_counts[shared_idx],
    )


def _extract_substrings(
    texts: pa.Array, row: np.ndarray, start: np.ndarray, length: np.ndarray
) -> pa.Array:
    data, offsets = batches.flat(texts)
    buffer = data.tobytes()
    buffer_start = offsets[row] + start
    bounds = zip(buffer_start.tolist(), (buffer_start + length).tolist())
    return pa.array((buffer[low:high] for low, high in bounds), pa.binary())


def _extract_shared_runs(
    block: pa.RecordBatch, annotations: pa.Table, width: int
) -> pa.Table:
    shared_idx, row, start, window_counts = _find_shared_runs(block, annotations)
    return pa.table(
        {name: block[name].take(row) for name in DOC_KEY}
        | {
            "start": start,
            "anchor": block["anchor"].flatten().take(shared_idx),
            "string": _extract_substrings(
                block["text"], row, start, window_counts + width - 1
            ),
        }
    )


def _resplit_strings(
    width: int, anchor_width: int, strings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in strings:
        runs = find_runs(batch["string"], width, anchor_width)
        num_runs = len(runs.text)
        for run_indices in np.array_split(
            np.arange(num_runs), num_runs * width // batches.MIB + 1
        ):
            row, start, window_counts = (
                runs.text[run_indices],
                runs.start[run_indices],
                runs.windows[run_indices],
            )
            yield pa.record_batch(
                {name: batch[name].take(row) for name in DOC_KEY}
                | {
                    "start": batch["start"].to_numpy()[row] + start,
                    "anchor": runs.anchor[run_indices],
                    "string": _extract_substrings(
                        batch["string"], row, start, window_counts + width - 1
                    ),
                }
            )


def _remove_repeats(
    block: pa.RecordBatch, annotations: pa.Table, width: int
) -> pa.Table:
    _, row, start, window_counts = _find_shared_runs(block, annotations)
    run_starts = row << 32 | start
    first_occurrences = annotations["originals"].combine_chunks()
    row = (
        annotations["row"]
        .take(pc.list_parent_indices(first_occurrences))
        .to_numpy()
        .astype(np.int64)
    )
    span_start, span_end = (
        field.to_numpy() for field in first_occurrences.flatten().flatten()
    )
    # First occurrences lie within the shared runs, so a duplicate range starts at a run start or a
    # first-occurrence end, and ends at a run end or a first-occurrence start.
    dup_starts = np.sort(np.concatenate([run_starts, row << 32 | span_end]))
    dup_ends = np.sort(
        np.concatenate([run_starts + window_counts, row << 32 | span_start])
    )
    span_start, span_end = _merge_ranges(
        dup_starts[dup_starts < dup_ends], dup_ends[dup_starts < dup_ends] + width - 1
    )
    row = span_start >> 32
    span_start = span_start & 0xFFFFFFFF
    span_end = span_end & 0xFFFFFFFF

    data, offsets = batches.flat(block["text"])
    boundaries = (np.stack([span_start, span_end], axis=1) + offsets[row, None]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    list_offsets = np.searchsorted(row, np.arange(len(block) + 1))
    spans = pa.StructArray.from_arrays([span_start, span_end], ["start", "end"])
    kept_offsets = (
        offsets - batches.lengths_to_offsets(span_end - span_start)[list_offsets]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": batches.list_array(spans, list_offsets),
            "kept": batches.binary_array(data[keep_mask], kept_offsets),
        }
    )
