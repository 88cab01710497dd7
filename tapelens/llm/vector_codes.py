"""Product quantisation of vectors to one byte per subvector, using k-means with norm-of-sum bounds.

Each subvector stores an upper bound on the distance to its assigned centroid and a lower bound on
the distance to any other, each tagged with the iteration in which it was exact. All previous
codebooks are retained, so a bound is relaxed by the centroids' net displacement since that
iteration. This never exceeds the sum of the per-iteration displacements, and is smaller whenever a
centroid changes direction (Newling and Fleuret, 2016). Only subvectors whose bounds overlap are
rescanned against all centroids.

All arithmetic uses integers, so the codes do not depend on partitioning. Each iteration is a single
pass that does not shuffle the vectors and persists the bounds to the shared directory.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapelens.functions import exprs
from tapelens.llm import batches
from tapelens.session import stored

# Per-subvector state kept between iterations. All zeros means uninitialised.
BOUNDS_DTYPE = np.dtype(
    {
        "names": ["code", "upper", "upper_round", "lower", "lower_round"],
        "formats": ["u1", "<u4", "u1", "<u4", "u1"],
    }
)

_MAX_DISTANCE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class QuantizerConfig:
    """Product quantisation settings.

    Attributes:
        parts: Number of subvectors per vector.
        entries: Number of centroids per codebook.
        rounds: Number of k-means iterations.
        scale: Fixed-point scale; a component x is converted to ``floor(scale * x)``.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if min(self.parts, self.entries, self.scale) < 1:
            raise ValueError("parts, entries and scale must be positive")
        if self.entries > 256 or not 0 <= self.rounds < 256:
            raise ValueError("a code and the number of a round must each fit in a byte")


@dataclass(frozen=True)
class CompressionResult:
    """The result of ``compress``.

    Attributes:
        codes: The id and passthrough columns, ``code`` (one byte per subvector) and the squared
            reconstruction ``error``.
        codebooks: Integer centroids, indexed by (subspace, centroid, dimension).
        rescans: Number of subvectors rescanned against all centroids in each iteration.
    """

    codes: DataFrame
    codebooks: np.ndarray
    rescans: list[int]


def compress(
    vectors: DataFrame,
    config: QuantizerConfig = QuantizerConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    carry: Sequence[str] = (),
) -> CompressionResult:
    """Fit one codebook per subspace on all vectors, then encode them.

    Rows whose vector is null or has a null or non-finite component are dropped. All other rows,
    including duplicates, are returned with their id and the ``carry`` columns; no other column is
    read. Vectors are zero-padded to the smallest common length divisible by ``config.parts``.

    Codebooks are initialised from the vectors with the lowest ids (nulls last, ties broken by
    vector), so a table with fewer rows than ``config.entries`` gets one centroid per row and an
    empty table gets none. Distance ties go to the first centroid, and the centroid of an empty
    cluster is left unchanged.

    Raises:
        ValueError: If components are so large that a squared error could overflow 64 bits.
    """
    values = F.col(vector_col).cast("array<double>").alias("values")
    df = vectors.select(F.struct(id_col, *carry).alias("row"), values)
    df = df.filter("forall(`values`, x -> abs(x) < double('Infinity'))")
    width = _part_width(df, config)
    state = df.selectExpr(
        "row",
        f"transform(`values`, x -> int(floor({config.scale} * x))) AS vector",
        f"unhex(repeat('00', {config.parts * BOUNDS_DTYPE.itemsize})) AS bounds",
    )
    seeds_df = state.orderBy(F.col("row")[id_col].asc_nulls_last(), "vector").limit(
        config.entries
    )
    seeds = seeds_df.select("vector").toArrow()["vector"].combine_chunks()
    history = [_split_subvectors(seeds, config.parts, width).swapaxes(0, 1)]
    rescans = []

    for _ in range(config.rounds if len(seeds) else 0):
        schema = StructType([*state.schema, *StructType.fromDDL("tally array<long>")])
        assigned = state.mapInArrow(partial(_run_iteration, np.stack(history)), schema)
        assigned = stored(assigned, "vector-bounds")
        *cluster_stats, rescan_count = _sum_batch_stats(assigned)
        history.append(_update_centroids(history[-1], cluster_stats))
        rescans.append(rescan_count)
        state = assigned.drop("tally")

    schema = StructType(
        [state.schema["row"], *StructType.fromDDL("code binary, error long")]
    )
    encoded = state.mapInArrow(partial(_encode, np.stack(history)), schema)
    passthrough_cols = (
        name for name in (id_col, *carry) if name.lower() not in ("code", "error")
    )
    codes = encoded.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), "code", "error"
    )
    return CompressionResult(codes, history[-1], rescans)


def assign(history: np.ndarray, subvectors: np.ndarray, bounds: np.ndarray) -> int:
    """Update ``bounds`` in place for the latest codebooks and return the number of rescans.

    ``subvectors`` is indexed by (vector, subspace, dimension) and ``history`` by (iteration,
    subspace, centroid, dimension). A subvector is skipped only if its centroid is strictly the
    nearest, so ties are always rescanned.
    """
    iteration = len(history) - 1
    codebooks = history[-1]
    subspaces = np.arange(subvectors.shape[1])
    drift = _ceil_sqrt(_squared_norm(history - codebooks))
    upper = bounds["upper"] + drift[bounds["upper_round"], subspaces, bounds["code"]]
    lower = (
        bounds["lower"]
        - _max_other_displacement(drift)[
            bounds["lower_round"], subspaces, bounds["code"]
        ]
    )

    row_idx, subspace_idx = candidates = np.nonzero(upper >= lower)
    tight_upper = _ceil_sqrt(
        _squared_norm(
            subvectors[candidates] - codebooks[subspace_idx, bounds["code"][candidates]]
        )
    )
    bounds["upper"][candidates], bounds["upper_round"][candidates] = (
        tight_upper,
        iteration,
    )

    needs_rescan = tight_upper >= lower[candidates]
    for subspace, codebook in enumerate(codebooks):
        rescan_idx = row_idx[needs_rescan & (subspace_idx == subspace)], subspace
        points = subvectors[rescan_idx]
        distances = np.stack(
            [_squared_norm(points - centroid) for centroid in codebook]
        )
        nearest = distances.argmin(axis=0), np.arange(len(points))
        bounds["code"][rescan_idx] = nearest[0]
        bounds["upper"][rescan_idx] = _ceil_sqrt(distances[nearest])
        distances[nearest] = _MAX_DISTANCE
        bounds["lower"][rescan_idx] = _floor_sqrt(distances.min(axis=0))
        bounds["lower_round"][rescan_idx] = iteration
    return int(needs_rescan.sum())


def _part_width(df: DataFrame, config: QuantizerConfig) -> int:
    max_exprs = (
        "max(size(`values`))",
        "max(greatest(array_max(`values`), -array_min(`values`)))",
    )
    max_length, max_abs = df.selectExpr(*max_exprs).first()
    width = -(-(max_length or 1) // config.parts)
    limit = (isqrt(_MAX_DISTANCE // (width * config.parts)) // 2 - 1) / config.scale
    if (max_abs or 0) > limit:
        raise ValueError(
            f"components must be within {limit:g} of 0 at this scale, not {max_abs:g}"
        )
    return width


def _sum_batch_stats(assigned: DataFrame) -> list[int]:
    """Sum the per-batch statistics element-wise, collecting only the totals to the driver."""
    by_position = assigned.selectExpr("posexplode(tally)").groupBy("pos")
    totals = by_position.agg(*exprs("sum(CAST(col AS DECIMAL(20, 0)))")).collect()
    return [int(total) for _, total in sorted(totals)]


def _update_centroids(codebooks: np.ndarray, cluster_stats: list[int]) -> np.ndarray:
    totals = np.array(cluster_stats, object).reshape(*codebooks.shape[:2], -1)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(
        np.int64
    )


def _assign_codes(
    history: np.ndarray, state: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    _, num_subspaces, _, width = history.shape
    for batch in filter(len, state):
        subvectors = _split_subvectors(batch["vector"], num_subspaces, width)
        bounds = (
            batches.flat(batch["bounds"])[0]
            .view(BOUNDS_DTYPE)
            .reshape(-1, num_subspaces)
            .copy()
        )
        yield batch, subvectors, bounds, assign(history, subvectors, bounds)


def _run_iteration(
    history: np.ndarray, state: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Update every row's bounds and attach each batch's sums and counts to its first row."""
    _, num_subspaces, num_centroids, width = history.shape
    for batch, subvectors, bounds, rescan_count in _assign_codes(history, state):
        sums = np.zeros((num_subspaces, num_centroids, width + 1), np.int64)
        np.add.at(
            sums,
            (np.arange(num_subspaces), bounds["code"]),
            np.insert(subvectors, width, 1, axis=2),
        )
        stats = np.append(sums, rescan_count)
        stats_array = batches.list_array(
            stats, np.minimum(np.arange(len(batch) + 1), 1) * len(stats)
        )
        columns = [batch["row"], batch["vector"], _rows_to_binary(bounds), stats_array]
        yield pa.record_batch(columns, ["row", "vector", "bounds", "tally"])


def _encode(
    history: np.ndarray, state: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codebooks = history[-1]
    for batch, subvectors, bounds, _ in _assign_codes(history, state):
        errors = _squared_norm(
            subvectors - codebooks[np.arange(len(codebooks)), bounds["code"]]
        ).sum(axis=1)
        columns = [batch["row"], _rows_to_binary(bounds["code"]), errors]
        yield pa.record_batch(columns, ["row", "code", "error"])


def _split_subvectors(vectors: pa.Array, num_subspaces: int, width: int) -> np.ndarray:
    padded = np.zeros((len(vectors), num_subspaces * width), np.int64)
    value_mask = (
        np.arange(num_subspaces * width) < vectors.value_lengths().to_numpy()[:, None]
    )
    padded[value_mask] = vectors.flatten().to_numpy()
    return padded.reshape(len(vectors), num_subspaces, width)


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(matrix).view(np.uint8)
    return batches.binary_array(data.ravel(), np.arange(len(data) + 1) * data.shape[1])


def _squared_norm(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def _floor_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = np.sqrt(squares).astype(np.int64)
    return roots - (roots * roots > squares)


def _ceil_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = _floor_sqrt(squares)
    return roots + (roots * roots < squares)


def _max_other_displacement(drift: np.ndarray) -> np.ndarray:
    """For each centroid, return the largest displacement of any other centroid in its codebook."""
    sorted_drift = np.sort(np.insert(drift, 0, 0, axis=-1))
    return np.where(
        drift == sorted_drift[..., -1:],
        sorted_drift[..., -2:-1],
        sorted_drift[..., -1:],
    )
