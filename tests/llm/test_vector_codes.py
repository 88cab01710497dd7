import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapelens.llm.queries import compressed_vectors
from tapelens.llm.vector_codes import BOUNDS_DTYPE, QuantizerConfig, assign, compress
from tests.llm.corpora import nulls_last

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
)


def to_arrow_table(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
    )


def find_nearest_centroid(
    codebook: list[list[int]], point: list[int]
) -> tuple[int, int]:
    """Return the squared distance to the nearest centroid and that centroid's index."""
    distances = (
        sum((a - b) ** 2 for a, b in zip(centroid, point)) for centroid in codebook
    )
    return min((distance, index) for index, distance in enumerate(distances))


def reference_codes(table: pa.Table) -> list[tuple]:
    """Compute the expected query rows by running brute-force k-means on each subspace."""
    rows = [
        (row["vec_id"], [math.floor(4096 * x) for x in row["embedding"]], row["label"])
        for row in table.to_pylist()
        if row["embedding"] is not None
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    rows.sort(key=lambda row: (nulls_last(row[0]), row[1]))
    width = math.ceil(max(len(vector) for _, vector, _ in rows) / 8)
    subspace_results, codebook_values = [], []
    for start in range(0, 8 * width, width):
        points = [
            (vector + [0] * 8 * width)[start : start + width] for _, vector, _ in rows
        ]
        codebook = points[:16]
        for _ in range(6):
            assignments = [
                find_nearest_centroid(codebook, point)[1] for point in points
            ]
            for index in set(assignments):
                members = [
                    point for point, code in zip(points, assignments) if code == index
                ]
                codebook[index] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        subspace_results.append(
            [find_nearest_centroid(codebook, point) for point in points]
        )
        codebook_values += [value for centroid in codebook for value in centroid]

    digest = sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    encoded_rows, error_by_label = [], Counter()
    for (vec_id, _, label), matches in zip(rows, zip(*subspace_results)):
        errors, indexes = zip(*matches)
        error_by_label[label] += sum(errors)
        encoded_rows.append((label, vec_id, bytes(indexes).hex(), sum(errors)))
    return [(*row, error_by_label[label], digest) for label, *row in encoded_rows]


def assert_matches_reference(spark, data_dir) -> None:
    actual = map(tuple, compressed_vectors(spark, str(data_dir)).collect())
    expected = reference_codes(pq.read_table(f"{data_dir}/embeddings.parquet"))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_codes_match_reference_kmeans_on_sample_data(spark, sample_dir):
    assert_matches_reference(spark, sample_dir)


@pytest.mark.parametrize("count", [0, 300])
def test_codes_match_reference_kmeans_with_edge_cases_and_ties(spark, tmp_path, count):
    rng = random.Random(5)
    coarse_vectors = [
        [rng.randint(-3, 2) / 4096 for _ in range(16)] for _ in range(count)
    ]
    rows = [(n // 2, vector, n % 3 or None) for n, vector in enumerate(coarse_vectors)]
    rows += [
        (-9, None, 1),
        (-8, [math.nan] * 16, 1),
        (-7, [None, 1], 1),
        (-6, [-math.inf], 1),
    ]
    rows += [(None, [0.001] * 16, None), *[(500, [-0.0001] * 13, 7)] * 2, (501, [], 7)]
    table = to_arrow_table(rows)
    for name in ("row", "values", "vector", "bounds", "tally", "code", "error"):
        table = table.append_column(name, [[name] * len(table)])
    (tmp_path / "embeddings.parquet").mkdir()
    for shard in range(3):
        pq.write_table(
            table[shard::3], tmp_path / "embeddings.parquet" / f"{shard}.parquet"
        )
    assert_matches_reference(spark, tmp_path)


def test_bounds_prune_most_rescans_for_clustered_vectors(spark):
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(4, 16))
    rows = [(n, centroids[n % 4] + rng.normal(size=16) / 20, 0) for n in range(400)]
    config = QuantizerConfig(parts=2, entries=4, rounds=2)
    first, second = compress(
        spark.createDataFrame(to_arrow_table(rows)), config
    ).rescans
    assert first == 2 * len(rows) and second < first / 10


def test_oscillating_centroid_does_not_loosen_bounds():
    history = np.array([[0, 100], [0, 160], [0, 100], [0, 160], [0, 19]]).reshape(
        5, 1, 2, 1
    )
    subvector = np.array([[[10]]])
    bounds = np.zeros((1, 1), BOUNDS_DTYPE)
    rescans = [
        assign(history[: iteration + 1], subvector, bounds) for iteration in range(4)
    ]
    # Summing the drift per iteration (120, then 180) would exceed the gap of 80 between the bounds.
    assert rescans == [1, 0, 0, 0] and bounds.item() == (0, 10, 0, 90, 0)
    assert assign(history, subvector, bounds) == 1 and bounds.item() == (1, 9, 4, 10, 4)


def test_returns_no_codes_without_valid_vectors(spark, tmp_path):
    for rows in ([], [(1, None, 1)]):
        pq.write_table(to_arrow_table(rows), tmp_path / "embeddings.parquet")
        assert compressed_vectors(spark, str(tmp_path)).collect() == []


def test_rejects_components_whose_errors_could_overflow(spark):
    with pytest.raises(ValueError, match="components must be within"):
        compress(spark.createDataFrame(to_arrow_table([(1, [1e30] * 8, 1)])))
