"""Near-duplicate document detection using SimHash and multi-index hashing.

Each 64-bit fingerprint is split into segments, and each segment has a table that maps its value to
the matching fingerprints. Two fingerprints that are close overall are very close in at least one
segment, so probing a small Hamming ball in each table finds every such pair (Norouzi et al., 2012).
Candidates are verified on all 64 bits. The search is exact: buckets and candidates are not capped.

Each table is bucketed by enough high bits of the segment to give a few hundred fingerprints per
bucket. Spark joins each bucket to those in the Hamming ball around its high bits. A task then
probes the remaining bits and verifies the candidates for a whole bucket pair at once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelens.llm import batches
from tapelens.llm.components import connected_components, build_star_forest
from tapelens.llm.corpus import (
    DOC_KEY,
    first_of_each,
    select_id_and_text,
    key_columns,
    split_by_key_bitmap,
    row_struct,
)
from tapelens.operators.joins import lookup_join
from tapelens.session import stored

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
_MAX_EDGES_IN_MEMORY = 500_000


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate criteria and search tuning parameters.

    ``segments`` and ``block_size`` affect performance only. Segment width should be about log2 of
    the distinct fingerprint count: use 3 segments for up to a few hundred million and 2 beyond.
    A bucket with more than ``block_size`` fingerprints is split and verified across multiple tasks.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segments: int = 3
    block_size: int = 1024

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.block_size) < 1 or self.max_distance < 0:
            raise ValueError(
                "sizes must be positive and the distance must not be negative"
            )
        if not 2 <= self.segments <= FINGERPRINT_BITS:
            raise ValueError(f"segments must be from 2 to {FINGERPRINT_BITS}")

    def tables(self) -> list[tuple[int, int, int]]:
        """Return the lowest bit, width and search radius of each segment that needs a table.

        The sum of ``radius + 1`` over all segments is ``max_distance + 1``, so a pair outside
        every segment's Hamming ball must differ in more than ``max_distance`` bits.
        """
        bounds = [
            FINGERPRINT_BITS * i // self.segments for i in range(self.segments, -1, -1)
        ]
        radii = [(self.max_distance - i) // self.segments for i in range(self.segments)]
        return [
            (low, high - low, r)
            for high, low, r in zip(bounds, bounds[1:], radii)
            if r >= 0
        ]


class _SegmentLayout(NamedTuple):
    """Bit layout of a segment: ``inner`` bits starting at ``low``, then ``outer`` bucket bits."""

    low: int
    inner: int
    outer: int
    radius: int


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a long.

    Words are split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, counting duplicates. A text shorter than one shingle
    is treated as a single shingle. A null text or one with no words has fingerprint 0.
    """
    return batches.map_texts(
        text, partial(_compute_fingerprints, shingle_words), "long", batches.MIB
    )


def near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's doc_id, fingerprint and component_id (the minimum id in its component).

    Documents are connected if their fingerprints differ in at most ``config.max_distance`` bits, so
    all null, empty and blank texts form one component. Duplicate rows get the same result. Rows
    with null ids are connected as usual; component_id is null only if every id in the component is
    null. Other columns are not read, and empty input returns no rows.
    """
    members_df = _assign_components(docs, config, id_col, text_col)
    component_ids_df = members_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(members_df, component_ids_df, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to one row per ``near_duplicates`` component, preserving all columns.

    Keeps the row with the minimum id, nulls last. Exactly one of any tied or duplicate rows is kept.
    """
    members_df = _assign_components(docs, config, id_col, text_col)
    agg_exprs = F.min(F.struct(*DOC_KEY)).alias("winner"), F.count("*").alias("n")
    groups_df = members_df.groupBy("root").agg(*agg_exprs).filter("n > 1")
    duplicates_df = stored(
        lookup_join(members_df, groups_df, ["root"], "inner").select(
            *DOC_KEY, "winner"
        ),
        "rivals",
    )
    candidates_df, unique_df = split_by_key_bitmap(
        docs.select(*key_columns(id_col, text_col), row_struct()), duplicates_df
    )
    drop_keys_df = duplicates_df.filter(F.struct(*DOC_KEY) != F.col("winner"))
    deduped_df = first_of_each(candidates_df, [*DOC_KEY], []).join(
        drop_keys_df, [*DOC_KEY], "left_anti"
    )
    return deduped_df.select("row").union(unique_df.select("row")).select("row.*")


def find_similarity_edges(
    fingerprints_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``fingerprint`` edges ``(a, b)`` with the same connectivity as all matching pairs.

    Each task reduces its verified pairs to a forest, so a dense cluster produces roughly one edge
    per member.
    """
    pairs_df = candidate_block_pairs(fingerprints_df, config)
    # Small inputs can be compute-heavy here, so data size must not determine the partition count.
    num_partitions = int(pairs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = pairs_df.repartition(num_partitions, "pair").drop("pair")
    return repartitioned_df.mapInArrow(
        partial(_verify_candidates, config.max_distance), "a long, b long"
    )


def candidate_block_pairs(
    fingerprints_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return candidate block pairs (``ours``, ``theirs``) with the Hamming ball left to probe.

    The ball has the given ``radius`` and covers ``width`` bits starting at bit ``low``.
    """
    distinct_df = stored(
        fingerprints_df.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    bucket_bits = (2 * distinct_df.count() // config.block_size).bit_length()
    layouts = [
        _SegmentLayout(
            low, max(0, width - bucket_bits), min(width, bucket_bits), radius
        )
        for low, width, radius in config.tables()
    ]
    blocks_df = stored(
        _build_table_blocks(distinct_df, layouts, config.block_size), "blocks"
    )
    return _match_table_blocks(blocks_df, layouts, config.max_distance)


def _assign_components(
    docs: DataFrame, config: SimHashConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's key, fingerprint and ``root``, the minimum fingerprint in its component."""
    fingerprints_df = select_id_and_text(docs, id_col, text_col).select(
        "doc_id",
        *key_columns(),
        fingerprint("text", config.shingle_words).alias("fingerprint"),
    )
    fingerprints_df = stored(fingerprints_df, "fingerprints")
    roots_df = connected_components(
        find_similarity_edges(fingerprints_df, config)
    ).withColumnRenamed("node", "fingerprint")
    members_df = lookup_join(fingerprints_df, roots_df, ["fingerprint"])
    return members_df.withColumn("root", F.coalesce("root", "fingerprint"))


def _build_table_blocks(
    distinct_df: DataFrame, layouts: list[_SegmentLayout], block_size: int
) -> DataFrame:
    """Build the segment tables, splitting each bucket's fingerprints into bounded-size blocks."""
    bucket_keys_sql = ", ".join(
        f"shiftrightunsigned(fingerprint, {low + inner}) & {(1 << outer) - 1}L"
        for low, inner, outer, _ in layouts
    )
    entries_df = distinct_df.selectExpr(
        "fingerprint", f"posexplode(array({bucket_keys_sql})) AS (segment, value)"
    )
    block_counts_df = entries_df.groupBy("segment", "value").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    entries_df = lookup_join(
        entries_df, block_counts_df.filter("blocks > 1"), ["segment", "value"]
    )
    block_col = F.expr("pmod(xxhash64(fingerprint), coalesce(blocks, 1))").alias(
        "block"
    )
    return entries_df.groupBy("segment", "value", block_col).agg(
        F.collect_list("fingerprint").alias("members"),
        F.bit_and("fingerprint").alias("set_in_all"),
        F.bit_or("fingerprint").alias("set_in_any"),
    )


def _hamming_ball(width: int, radius: int) -> list[int]:
    bit_subsets = (
        bits for size in range(radius + 1) for bits in combinations(range(width), size)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_subsets]


def _match_table_blocks(
    blocks_df: DataFrame, layouts: list[_SegmentLayout], max_distance: int
) -> DataFrame:
    """Join each block to the blocks in its bucket key's Hamming ball, emitting each pair once."""
    segment_probes = [
        blocks_df.filter(F.col("segment") == segment).selectExpr(
            "*",
            f"explode(array({'L, '.join(map(str, _hamming_ball(outer, radius)))}L)) AS flips",
            f"named_struct('low', {low}, 'width', {inner}, 'radius', {radius}) AS ball",
        )
        for segment, (low, inner, outer, radius) in enumerate(layouts)
    ]
    probes_df = reduce(DataFrame.union, segment_probes).selectExpr(
        "*", "value ^ flips AS wanted"
    )
    # The last predicate is a distance lower bound: bits that differ for every cross-block pair.
    join_condition = F.expr(f"""p.segment = t.segment AND p.wanted = t.value
        AND (p.flips != 0 OR p.block < t.block OR p.block = t.block AND size(t.members) > 1)
        AND bit_count(p.set_in_all & ~t.set_in_any | t.set_in_all & ~p.set_in_any)
            <= {max_distance}""")
    pairs_df = (
        probes_df.filter("wanted >= value")
        .alias("p")
        .join(blocks_df.alias("t"), join_condition)
    )
    return pairs_df.selectExpr(
        "xxhash64(p.segment, p.value, p.block, t.value, t.block) AS pair",
        "p.members AS ours",
        "t.members AS theirs",
        "p.ball.low",
        "p.ball.width",
        "p.ball.radius - bit_count(p.flips) AS radius",
    )


def _verify_candidates(
    max_distance: int, matches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_forest_batch(edges: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(build_star_forest(*np.hstack(edges))), names=["a", "b"]
        )

    get_flip_masks = cache(lambda width, radius: np.array(_hamming_ball(width, radius)))
    edges, num_buffered = [], 0
    for batch in matches:
        ball_params = (batch[name].to_pylist() for name in ("low", "width", "radius"))
        for left_block, right_block, low, width, radius in zip(
            batch["ours"], batch["theirs"], *ball_params
        ):
            blocks = left_block.values.to_numpy(), right_block.values.to_numpy()
            left, right = _probe_hamming_ball(
                *blocks, low, (1 << width) - 1, get_flip_masks(width, radius)
            )
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            is_match &= left != right
            edges.append(np.stack([left[is_match], right[is_match]]))
            num_buffered += edges[-1].shape[1] + 1
            if num_buffered >= _MAX_EDGES_IN_MEMORY:
                yield build_forest_batch(edges)
                edges, num_buffered = [], 0
    if edges:
        yield build_forest_batch(edges)


def _probe_hamming_ball(
    left: np.ndarray, right: np.ndarray, low: int, mask: int, flip_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (left, right) fingerprint pairs whose masked bits XOR to one of ``flip_masks``."""
    right = right[np.argsort(right >> low & mask)]
    sorted_keys = right >> low & mask
    probe_keys = ((left >> low & mask)[:, None] ^ flip_masks).ravel()
    match_starts = np.searchsorted(sorted_keys, probe_keys)
    probe_idx, match_idx = batches.expand_segments(
        np.searchsorted(sorted_keys, probe_keys, "right") - match_starts
    )
    return (
        left[probe_idx // len(flip_masks)],
        right[match_starts[probe_idx] + match_idx],
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, text_offsets = batches.split_words(texts)
    word_bytes, offsets = batches.flat(words)
    normalized = np.insert(word_bytes, offsets[1:], ord(" ")).tobytes().lower()
    word_starts = offsets + np.arange(len(offsets))

    word_counts = np.diff(text_offsets)
    shingle_lengths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - shingle_lengths + 1
    text_idx, shingle_idx = batches.expand_segments(shingle_counts)
    first_word = text_offsets[text_idx] + shingle_idx
    bounds = zip(
        memoryview(word_starts[first_word]),
        memoryview(word_starts[first_word + shingle_lengths[text_idx]] - 1),
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(normalized[start:end], SHINGLE_SEED) for start, end in bounds),
        np.uint64,
    )

    shingle_offsets = batches.lengths_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(FINGERPRINT_BITS):
        bit_counts = batches.sums(hashes.view(np.int64) >> bit & 1, shingle_offsets)
        fingerprints |= (2 * bit_counts > shingle_counts).astype(np.int64) << bit
    return pa.array(fingerprints)
