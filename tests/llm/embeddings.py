"""Helpers for building small synthetic embedding DataFrames in tests."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlift.storage.scratch import create_small_df

Embedding = tuple[int | None, Sequence[float | None] | None, int | None]

INVALID_EMBEDDINGS: list[Embedding] = [
    (9000, None, 1),
    (9001, [1.0, None], 1),
    (9002, [math.nan, 1.0], 1),
    (9003, [1.0, math.inf], 2),
    (9004, [-math.inf], 2),
]

# Column names that operators use internally, plus names that need quoting.
COLLIDING_COLUMN_NAMES = [
    "vector",
    "cell",
    "tile",
    "score",
    "ids",
    "floor",
    "place",
    "chosen",
    "rank",
    "a.b",
    "c`d",
]


def create_embeddings_df(
    spark: SparkSession, rows: Iterable[Embedding], partitions: int = 3
) -> DataFrame:
    df = create_small_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    ).repartition(partitions)
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))


def build_embedding_rows(vectors: np.ndarray, labels: int = 3) -> list[Embedding]:
    return [
        (vec_id, vector, vec_id % labels)
        for vec_id, vector in enumerate(vectors.tolist())
    ]


def clustered(
    seed: int, count: int, dim: int, num_clusters: int, spread: float
) -> np.ndarray:
    """Generate unit vectors clustered around random centroids."""
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((num_clusters, dim))
    vectors = centroids[
        rng.integers(num_clusters, size=count)
    ] + spread * rng.standard_normal((count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pad_vector(vector: Sequence[float], dim: int) -> np.ndarray:
    return np.pad(np.array(vector, float), (0, dim - len(vector)))
