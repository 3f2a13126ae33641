"""Feature binning for training rows, materialized once and reused across all folds and trials."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlift.models.histograms import (
    binned_blocks,
    feature_columns,
    binned_row_dtype,
)
from sessionlift.storage.scratch import materialize

# Matches the sample size MLlib uses to compute its bin edges.
_EDGE_SAMPLE_ROWS = 10_000
_MAX_TASK_BYTES = 256 * 2**20


class BinnedRows(NamedTuple):
    """Serialized ``blocks`` of binned rows with NumPy dtype ``kind``, and the bin ``edges`` of each feature."""

    blocks: DataFrame
    kind: np.dtype
    edges: Sequence[np.ndarray]
    bins: int


def compute_bin_edges(sample: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values: all if they fit in ``bins``, else those nearest quantiles."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    cum_counts = counts.cumsum()
    edge_numbers = np.arange(1, bins)
    nearest = np.searchsorted(
        (cum_counts[:-1] + cum_counts[1:]) / 2,
        edge_numbers * len(sample) / bins,
        side="right",
    )
    # When several edges fall on one frequent value, shift the duplicates to the following values.
    edge_indices = np.maximum.accumulate(nearest - edge_numbers) + edge_numbers
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def bin_rows(
    df: DataFrame, row_key: Sequence[str], rows: int, width: int, folds: int, bins: int
) -> BinnedRows:
    """Bin and materialize a DataFrame with ``fold``, ``label`` and a ``numbers`` array of ``width`` features.

    ``rows`` is the total row count. Bin edges are computed from a bounded sample that depends only on the row keys.
    Output files are evenly sized and bounded in size, and their count is a multiple of the number of cores.
    """
    hashed = df.select(F.xxhash64(*row_key).alias("draw"), "fold", "label", "numbers")
    sample_size = max(_EDGE_SAMPLE_ROWS, bins**2)
    sample = (
        hashed.filter(F.pmod("draw", F.lit(rows)) < sample_size)
        .orderBy("draw")
        .limit(2 * sample_size)
        .toArrow()
    )
    columns = feature_columns(sample["numbers"].combine_chunks(), width)
    edges = [compute_bin_edges(column, bins) for column in columns]
    row_dtype = binned_row_dtype(width, bins, folds)

    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(
        rows * row_dtype.itemsize / (num_cores * _MAX_TASK_BYTES)
    )
    blocks = hashed.mapInArrow(
        partial(binned_blocks, kind=row_dtype, edges=edges), "block binary"
    )
    return BinnedRows(
        materialize(blocks.repartition(num_partitions)), row_dtype, edges, bins
    )
