import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pytest
from pyspark.errors import PythonException

from tapelens.llm import packing, queries
from tapelens.llm.bin_completion import (
    best_fit_decreasing,
    waste_lower_bound,
    solve_bin_packing,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_corpus,
    make_edge_case_rows,
    load_sample_rows,
)


def length_histogram(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1).tolist()


def optimal_bin_count(lengths, capacity):
    """Return the minimum number of bins over all insertion orders of the pieces."""

    @cache
    def solve_subset(placed_mask):
        candidates = []
        for piece, length in enumerate(lengths):
            if placed_mask >> piece & 1:
                num_bins, fill = solve_subset(placed_mask ^ 1 << piece)
                candidates.append(
                    (num_bins, fill + length)
                    if fill + length <= capacity
                    else (num_bins + 1, length)
                )
        return min(candidates, default=(1, 0))

    return solve_subset(2 ** len(lengths) - 1)[0]


def expected_pieces(rows, encode, capacity):
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(encode(text), "<u4")
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            pieces[doc_id, piece, start, end - start, zlib.crc32(ids[start:end])] += 1
    return pieces


def assemble_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, end = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets
        assert end <= capacity
    return sequences


def test_solver_is_optimal_even_when_best_fit_is_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        capacity = rng.choice([1, 2, 11, 20, 41, 100])
        max_length = rng.choice([capacity, capacity // 2 + 1, capacity // 2 + 1])
        lengths = [
            rng.randint(capacity // 6 + 1, max_length)
            for _ in range(rng.randint(6, 10))
        ]
        counts = length_histogram(lengths, capacity)
        bins = solve_bin_packing(counts, 10**6)
        assert sorted(chain(*bins)) == sorted(lengths)
        assert max(map(sum, bins)) <= capacity
        assert len(bins) == optimal_bin_count(lengths, capacity)
        assert waste_lower_bound(counts) <= len(bins) * capacity - sum(lengths)
        num_improved += len(bins) < len(best_fit_decreasing(counts))
    assert num_improved >= 5


@pytest.mark.parametrize("steps", [0, 500, 50_000])
def test_solver_packs_all_pieces_when_step_limit_is_reached(steps):
    lengths = random.Random(1).choices(range(200, 500), k=900)
    counts = length_histogram(lengths, 1024)
    bins = solve_bin_packing(counts, steps)
    assert sorted(chain(*bins)) == sorted(lengths)
    assert max(map(sum, bins)) <= 1024
    assert len(bins) <= len(best_fit_decreasing(counts))
    assert len(bins) < len(best_fit_decreasing(counts)) or steps < 50_000


def test_sample_is_fully_packed_with_low_waste(spark, sample_dir, library_ids):
    packed_rows = queries.best_fit_packing(spark, sample_dir).collect()
    expected = expected_pieces(load_sample_rows(sample_dir), library_ids, 1024)
    assert Counter(row[:5] for row in packed_rows) == expected
    lengths = [row.length for row in packed_rows]
    num_sequences = len(assemble_sequences(packed_rows, 1024))
    assert num_sequences <= min(
        len(best_fit_decreasing(length_histogram(lengths, 1024))),
        1.01 * sum(lengths) / 1024,
    )


def test_edge_cases_across_many_groups_assemble_into_sequences(
    spark, byte_tokenizer_path, library_ids
):
    config = packing.PackingConfig(capacity=256, group_size=60)
    rows = [*make_edge_case_rows(), (8, " a" * 255), (9, " a" * 256), (10, " a" * 511)]
    pieces_df = packing.split_into_pieces(
        make_corpus(spark, rows, clashing=True), byte_tokenizer_path, 2, config
    )
    packed_df = packing.pack_pieces(pieces_df, config)
    packed_rows = packed_df.collect()
    actual = Counter((*row[:4], zlib.crc32(row.ids)) for row in packed_rows)
    assert actual == expected_pieces(rows, library_ids, 256)
    assert {
        row.sequence_id: row[1:]
        for row in packing.assemble_sequences(packed_df).collect()
    } == {
        sequence_id: (
            b"".join(r.ids for r in parts),
            [r.doc_id for r in parts],
            [r.offset for r in parts],
        )
        for sequence_id, parts in assemble_sequences(packed_rows, 256).items()
    }


def test_packing_preserves_columns_with_conflicting_names(spark):
    extra_columns = [
        name
        for name in CONFLICTING_COLUMNS
        if name not in ("piece", "length", "sequence_id", "offset")
    ]
    docs = make_corpus(spark, [(1, "a"), (1, "a"), (None, None)], clashing=True).drop(
        "piece", "length"
    )
    packed_df = packing.pack_pieces(docs.selectExpr("*", "0 AS piece", "300 AS length"))
    assert sorted(packed_df.select("offset", *extra_columns).collect()) == [
        (offset, *extra_columns) for offset in (0, 300, 600)
    ]


def test_empty_table_produces_no_sequences(spark, byte_tokenizer_path):
    assert packing.pack_pieces(
        packing.split_into_pieces(make_corpus(spark, []), byte_tokenizer_path, 2)
    ).isEmpty()


def test_rejects_piece_longer_than_sequence_capacity(spark):
    with pytest.raises(PythonException, match="from 1 to 1024"):
        packing.pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 1025 AS length")
        ).collect()
