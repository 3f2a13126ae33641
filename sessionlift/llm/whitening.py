"""PCA whitening of embeddings using an incremental eigendecomposition of their covariance.

1. Each partition streams its rows through centred rank-one updates of a :class:`~sessionlift.llm.spectrum.Spectrum`.
2. The per-partition spectra are merged by a tree reduction, also using rank-one updates.
3. A second pass projects all rows onto the leading eigenvectors. Decomposing the small projected covariance
   (Rayleigh-Ritz) removes the rounding error accumulated by the updates.

Input rows are never shuffled, and each task holds only one batch and one square matrix in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlift.llm.arrays import to_list_array
from sessionlift.llm.spectrum import Spectrum
from sessionlift.llm.vectors import to_padded_matrix, is_valid_vector
from sessionlift.storage.tables import VersionedFolder, write_metadata

_MERGE_FAN_IN = 8
_OVERSAMPLING_COMPONENTS = 8
# A variance below this fraction of the largest, or a standard deviation below this fraction of the mean, may be
# purely rounding error.
_MIN_VARIANCE_RATIO = 1e-12
_SUMMARY_SCHEMA = "part long, summary binary"


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: the row count, the ``mean``, and unit ``directions`` by descending ``variances``."""

    rows: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def _reduce_partitions(
    vectors: DataFrame,
    dim: int,
    summarize: Callable[[Iterator[np.ndarray]], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Summarize each partition's blocks as a flat array, then merge the summaries with a tree reduction."""

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = summarize(
            to_padded_matrix(batch[0], dim) for batch in batches if len(batch)
        )
        yield pa.record_batch(
            {"part": [TaskContext.get().partitionId()], "summary": [summary.tobytes()]}
        )

    def merge_group(group: pa.Table) -> pa.Table:
        summary = reduce(
            merge, map(np.frombuffer, group.sort_by("part")["summary"].to_pylist())
        )
        return pa.table(
            {
                "part": [group["part"][0].as_py() // _MERGE_FAN_IN],
                "summary": [summary.tobytes()],
            }
        )

    summaries = vectors.mapInArrow(summarize_partition, _SUMMARY_SCHEMA)
    num_partitions = vectors.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _MERGE_FAN_IN)
        grouped = summaries.withColumn(
            "group", F.floor(F.col("part") / _MERGE_FAN_IN).cast("int")
        )
        summaries = (
            grouped.repartitionById(num_partitions, "group")
            .groupBy("group")
            .applyInArrow(merge_group, _SUMMARY_SCHEMA)
        )
    return np.frombuffer(merge_group(summaries.toArrow())["summary"][0].as_py())


def _compute_spectrum(vectors: DataFrame, dim: int) -> Spectrum:
    def summarize(blocks: Iterator[np.ndarray]) -> np.ndarray:
        return reduce(Spectrum.with_rows, blocks, Spectrum.empty(dim)).packed()

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return Spectrum.unpacked(left).merged(Spectrum.unpacked(right)).packed()

    return Spectrum.unpacked(_reduce_partitions(vectors, dim, summarize, merge))


def _projected_covariance(
    vectors: DataFrame, mean: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the covariance of the centred vectors projected onto ``basis``, and the total unprojected variance."""
    basis_size = basis.shape[1]

    def summarize(blocks: Iterator[np.ndarray]) -> np.ndarray:
        sums = np.zeros(2 + basis_size * basis_size)
        for block in blocks:
            centred = block - mean
            projected = centred @ basis
            sums += np.append(
                [len(block), np.square(centred).sum()], projected.T @ projected
            )
        return sums

    sums = _reduce_partitions(vectors, len(mean), summarize, np.add)
    return sums[2:].reshape(basis_size, basis_size) / sums[0], float(sums[1] / sums[0])


def _select_valid_vectors(df: DataFrame, vector_col: str) -> tuple[DataFrame, int, int]:
    """Return the valid vectors, their count and their maximum length."""
    vectors = df.filter(is_valid_vector(vector_col)).select(
        F.col(vector_col).cast("array<double>").alias("vector")
    )
    num_rows, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return vectors, num_rows, dim or 0


def fit_whitening(
    df: DataFrame, components: int | None = None, vector_col: str = "embedding"
) -> Whitening:
    """Fit the leading ``components`` (all by default) of the population covariance (divisor n) of ``vector_col``.

    Invalid vectors (see :mod:`sessionlift.llm.vectors`) are skipped, and rows are not deduplicated. Zero-variance
    directions cannot be whitened and are dropped, so empty input or identical vectors yield no components. Each
    direction's largest-magnitude element is positive. For equal variances, the orthogonal directions are arbitrary.
    """
    if components is not None and components < 1:
        raise ValueError("Whitening needs at least one component")
    vectors, num_rows, dim = _select_valid_vectors(df, vector_col)
    if not dim:
        return Whitening(num_rows, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    spectrum = _compute_spectrum(vectors, dim)
    num_components = components or dim
    basis, _ = np.linalg.qr(
        spectrum.vectors[:, ::-1][:, : num_components + _OVERSAMPLING_COMPONENTS]
    )
    covariance, total_variance = _projected_covariance(vectors, spectrum.mean, basis)
    variances, rotation = np.linalg.eigh(covariance)

    noise_floor = max(
        _MIN_VARIANCE_RATIO * variances[-1],
        np.square(_MIN_VARIANCE_RATIO * spectrum.mean).sum(),
    )
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:num_components]
    directions = (basis @ rotation[:, top_indices]).T
    signs = np.sign(
        np.take_along_axis(
            directions, np.abs(directions).argmax(axis=1)[:, None], axis=1
        )
    )
    return Whitening(
        num_rows,
        spectrum.mean,
        directions * signs,
        variances[top_indices],
        total_variance,
    )


def save_whitening(spark: SparkSession, model: Whitening, path: str) -> None:
    """Save a model as a new version at ``path``, so that future vectors can be mapped into exactly the same space."""
    write_metadata(
        spark,
        path,
        {name: np.asarray(value).tolist() for name, value in vars(model).items()},
    )


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    """Load a model saved by :func:`save_whitening`, with no loss of precision."""
    metadata = VersionedFolder(spark, path).notes()
    mean = np.array(metadata["mean"])
    variances = np.array(metadata["variances"])
    directions = np.reshape(metadata["directions"], (len(variances), len(mean)))
    return Whitening(
        metadata["rows"], mean, directions, variances, metadata["total_variance"]
    )


def whiten(df: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add a ``whitened`` column: the centred vector projected onto each component, divided by its standard deviation.

    The result is null for invalid vectors. All rows are kept, and an existing ``whitened`` column is replaced.
    """
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.mean, model.directions.T / np.sqrt(model.variances))
    )

    def project(vectors: pa.Array) -> pa.Array:
        mean, transform = broadcast_params.value
        whitened = (to_padded_matrix(vectors, len(mean)) - mean) @ transform
        return to_list_array(whitened.ravel(), np.full(len(vectors), whitened.shape[1]))

    valid_vector = F.when(
        is_valid_vector(vector_col), F.col(vector_col).cast("array<double>")
    )
    return df.withColumn(
        "whitened",
        F.when(
            is_valid_vector(vector_col),
            F.arrow_udf(project, "array<double>")(valid_vector),
        ),
    )


def identity_error(df: DataFrame, vector_col: str = "whitened") -> float:
    """Return the maximum absolute difference between the valid vectors' covariance and the identity, or 0 if empty."""
    vectors, _, dim = _select_valid_vectors(df, vector_col)
    if not dim:
        return 0.0
    mean = vectors.agg(
        *(F.avg(F.coalesce(F.get("vector", i), F.lit(0.0))) for i in range(dim))
    ).first()
    covariance, _ = _projected_covariance(vectors, np.array(mean), np.eye(dim))
    return float(np.abs(covariance - np.eye(dim)).max())
