"""Assemble feature columns into MLlib feature vectors and training sets."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlift.functions.text import quoted
from sessionlift.models.binning import BinnedRows, bin_rows
from sessionlift.models.histograms import MISSING
from sessionlift.operators.dictionary import CategoryDictionary
from sessionlift.operators.joins import join_on_row_key
from sessionlift.storage.scratch import bucketed, cached, scratch_scope

SHARED_FIT_ROWS_CONF = "spark.sessionlift.sharedFitRows"
_DEFAULT_SHARED_FIT_ROWS = 100_000

_MIN_CELLS_PER_TASK = 5_000_000
_MAX_CELLS_PER_TASK = 16_000_000
_SMALL_TASK_COUNT = 8
# Small enough for a batch's totals to fit in the CPU cache.
_MAX_MEANS_PER_BATCH = 4096


@dataclass(frozen=True)
class FeatureLayout:
    """A model's numeric features and its unordered categorical features, which are target encoded by mean label.

    For the model that holds out one of the ``folds``, a row's encoding excludes both that fold and the row's own.
    Every category value is encoded separately, however rare, and no label leaks into a feature evaluated against it.
    A row's label sum and count per category and fold are looked up when a feature vector is needed. Unless a join or
    materialization separates them, Spark runs the lookup and the division as one step that outputs only the means.
    """

    numeric: Sequence[str]
    categories: Sequence[str] = ()
    folds: int = 0
    row_key: Sequence[str] = ()

    @property
    def features(self) -> list[str]:
        """All feature names, in vector order."""
        return [*self.numeric, *self.categories]

    def require_features(self, df: DataFrame) -> None:
        """Raise ``ValueError`` if ``df`` is missing any feature column."""
        missing = set(self.features) - set(df.columns)
        if missing:
            raise ValueError(f"The table lacks the model's features {sorted(missing)}")

    def with_totals(self, df: DataFrame, totals: DataFrame | None) -> DataFrame:
        """Add the per-fold category totals that :meth:`shared_columns` needs, looked up in a materialized table."""
        self.require_features(df)
        if not self.categories:
            return df
        lookup_df, totals_col = self.totals_lookup(df, totals)
        return lookup_df.select(*map(quoted, df.columns), totals_col.alias("_totals"))

    def totals_lookup(
        self, df: DataFrame, totals: DataFrame, num_buckets: int | None = None
    ) -> tuple[DataFrame, Column]:
        """Return the rows and an expression over them for each category's totals, zeroed for the row's own ``fold``."""
        lookup_df, lookup_cols, search_batch = CategoryDictionary(
            totals, "totals"
        ).batch_search(df, self.categories, self.row_key, num_buckets)
        num_categories = len(self.categories)
        num_folds = self.folds

        def look_up_totals(row_folds: pa.Array, *batch: pa.Array) -> pa.Array:
            sums = np.zeros((len(row_folds), num_categories, num_folds, 2))
            row_folds = row_folds.fill_null(0).to_numpy()
            for category_idx, matches in enumerate(search_batch(*batch)):
                sums[matches.is_valid().to_numpy(False), category_idx] = (
                    matches.flatten().to_numpy(False).reshape(-1, num_folds, 2)
                )
            for fold_idx in range(num_folds):
                sums[row_folds == fold_idx + 1, :, fold_idx] = 0
            nested = pa.array(sums.ravel())
            for size in (2 * num_folds, num_categories):
                nested = pa.ListArray.from_arrays(
                    np.arange(0, len(nested) + 1, size, dtype=np.int32), nested
                )
            return nested

        fold_col = (F.col("fold") if "fold" in df.columns else F.lit(None)).cast("int")
        return lookup_df, F.arrow_udf(look_up_totals, "array<array<double>>")(
            fold_col, *lookup_cols
        )

    def numbers(self) -> Column:
        """Return the numeric features as an array, rounded to single precision and with missing values filled."""
        return F.expr(
            _array_sql(_numeric_feature_sql(quoted(name)) for name in self.numeric)
        ).cast("array<double>")

    def shared_columns(self) -> list[Column]:
        """Return the columns shared by all fold models: the numeric ``features`` and any category ``totals``."""
        totals = F.col("_totals").alias("totals")
        return [
            _to_ml_vector(self.numbers(), len(self.numeric), "features"),
            *([totals] if self.categories else []),
        ]

    def vector_name(self, fold: int) -> str:
        """Return the name of the :meth:`vectors` column used by a fold's model."""
        return f"features_{fold}" if self.categories else "features"

    def vectors(self, folds: Iterable[int]) -> list[Column]:
        """Build feature vectors from :meth:`shared_columns`: one per fold with categories, otherwise one in total."""
        if not self.categories:
            return [F.col("features")]
        folds = list(folds)
        means = _held_out_means(len(self.categories), self.folds, folds)

        def build_vector(fold: int) -> Column:
            values = F.concat(
                vector_to_array(F.col("features")), means[f"without_{fold}"]
            )
            return _to_ml_vector(values, len(self.features), self.vector_name(fold))

        return list(map(build_vector, folds))


def _held_out_means(
    num_categories: int, folds: int, held_out_folds: Sequence[int]
) -> Column:
    """Return a struct of category mean labels, where ``without_<fold>`` excludes that fold and the row's own.

    The remaining folds are summed, with no subtraction, so excluded labels cannot leak even through rounding error.
    """
    field_names = [f"without_{fold}" for fold in held_out_folds]

    def compute_means(totals: pa.Array) -> pa.Array:
        sums = totals.flatten().flatten().to_numpy().reshape(-1, folds, 2)
        means = np.empty((len(held_out_folds), len(sums)))
        for start in range(0, len(sums), _MAX_MEANS_PER_BATCH):
            batch_slice = slice(start, start + _MAX_MEANS_PER_BATCH)
            by_fold = sums[batch_slice].transpose(1, 2, 0).copy()
            for fold_means, fold in zip(means, held_out_folds):
                label_sums, counts = sum(
                    by_fold[fold_idx]
                    for fold_idx in range(folds)
                    if fold_idx + 1 != fold
                )
                fold_means[batch_slice] = (
                    label_sums / np.where(counts > 0, counts, np.nan)
                ).astype(np.float32)
        means[np.isnan(means)] = MISSING
        offsets = pa.array(np.arange(len(totals) + 1) * num_categories, pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, fold_means) for fold_means in means],
            field_names,
        )

    return F.arrow_udf(
        compute_means, ", ".join(f"{name} array<double>" for name in field_names)
    )("totals")


def _to_ml_vector(values: Column, size: int, name: str) -> Column:
    return array_to_vector(values).alias(
        name, metadata={"ml_attr": {"num_attrs": size, "attrs": {}}}
    )


def _numeric_feature_sql(column_sql: str) -> str:
    # Single precision drops the low-order bits of a sum, which vary with row order and must not affect splits.
    return f"nanvl(coalesce(double(float({column_sql})), {MISSING}), {MISSING})"


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def log_label(revenue: str) -> Column:
    """Return the training label, ``ln(1 + revenue)``, treating null revenue as 0."""
    return F.log1p(F.coalesce(revenue, F.lit(0)))


def assemble_features(
    df: DataFrame,
    layout: FeatureLayout,
    revenue: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the model matrix: ``passthrough_cols``, the layout's shared columns, and log revenue as ``label``."""
    return df.select(
        *passthrough_cols, *layout.shared_columns(), log_label(revenue).alias("label")
    )


@dataclass(frozen=True)
class TrainingSet:
    """A materialized model matrix with a ``fold`` column, shared by all folds and trials that train on it.

    Categorical columns are stored unencoded, and ``totals`` is the expression that looks up their totals. For a shared
    fit, the ``binned`` rows are materialized instead of the matrix, once per requested bin count.
    """

    matrix: DataFrame
    layout: FeatureLayout
    row_key: Sequence[str]
    fold_rows: Mapping[int, int]
    tasks: int
    baseline_rmse: float | None
    totals: Column | None = None
    binned: Callable[[int], BinnedRows] | None = None

    @property
    def rows(self) -> int:
        """The total row count across all folds."""
        return sum(self.fold_rows.values())

    @contextmanager
    def inputs(
        self, folds: Sequence[int], residuals_df: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """Yield a cached DataFrame of row keys, ``fold``, feature vectors and ``residual_<fold>`` for ``folds``.

        ``residuals_df`` comes from :meth:`store_residuals`. If omitted, each residual is initialized to the label.
        The cache is disk-only, leaving memory for the binned rows that a fit scans at every level of every tree.
        """
        df = (
            self.matrix
            if residuals_df is None
            else join_on_row_key(self.matrix, residuals_df, self.row_key, "left")
        )
        df = df if self.totals is None else df.withColumn("totals", self.totals)
        target_cols = (
            F.col("label" if residuals_df is None else name).alias(name)
            for name in map(residual_name, folds)
        )
        df = df.select(*self.row_key, "fold", *self.layout.vectors(folds), *target_cols)
        with cached(df, StorageLevel.DISK_ONLY) as inputs_df:
            inputs_df.count()
            yield inputs_df

    def store_residuals(self, inputs_df: DataFrame, folds: Sequence[int]) -> DataFrame:
        """Materialize the residuals of ``folds``, without features, using the same bucketing as the matrix."""
        return bucketed(
            inputs_df.select(*self.row_key, *map(residual_name, folds)),
            self.row_key,
            self.tasks,
        )


def residual_name(fold: int) -> str:
    """Return the name of the residual column for a fold's model."""
    return f"residual_{fold}"


@contextmanager
def training_set(
    df: DataFrame,
    layout: FeatureLayout,
    revenue: str,
    row_key: Sequence[str],
    folds: int,
    totals: DataFrame | None = None,
) -> Iterator[TrainingSet]:
    """Prepare rows with a ``fold`` from 1 to ``folds`` for training. ``df`` should read from a materialized table.

    Rows are bucketed and sorted by row key, with one bucket per task. This balances tasks, makes a fit reproducible
    regardless of input partitioning, lets a partition lost mid-fit be recovered identically, and avoids a shuffle when
    joining residuals. A layout with categories requires the materialized table of their per-fold ``totals``. Without
    categories, all folds have the same features and share one fit at ``spark.sessionlift.sharedFitRows`` rows or more.
    """
    layout.require_features(df)
    label = log_label(revenue)
    fold_stats = {
        row[0]: row[1:]
        for row in df.rollup("fold").agg(F.count("*"), F.stddev_pop(label)).collect()
    }
    num_rows, baseline_rmse = fold_stats.pop(None, (0, None))
    if len(fold_stats) < 2 or not set(fold_stats) <= set(range(1, folds + 1)):
        raise ValueError(
            f"Training needs rows in at least two of the folds 1 to {folds}, not in {sorted(fold_stats)}"
        )
    fold_rows = {fold: fold_stats.get(fold, (0,))[0] for fold in range(1, folds + 1)}

    # MLlib samples per task, so the task count must depend on the data rather than on the cluster.
    num_cells = num_rows * len(layout.features) * max(layout.folds, 1)
    num_tasks = max(
        math.ceil(num_cells / _MAX_CELLS_PER_TASK),
        min(math.ceil(num_cells / _MIN_CELLS_PER_TASK), _SMALL_TASK_COUNT),
    )
    with scratch_scope(df.sparkSession):
        passthrough_cols = list(
            map(quoted, dict.fromkeys([*row_key, "fold", *layout.categories]))
        )
        matrix, totals_col, get_binned_rows = (
            assemble_features(
                df, FeatureLayout(layout.numeric), revenue, passthrough_cols
            ),
            None,
            None,
        )
        if layout.categories:
            matrix, totals_col = layout.totals_lookup(
                bucketed(matrix, row_key, num_tasks), totals, num_tasks
            )
        elif num_rows < int(
            df.sparkSession.conf.get(
                SHARED_FIT_ROWS_CONF, str(_DEFAULT_SHARED_FIT_ROWS)
            )
        ):
            matrix = bucketed(matrix, row_key, num_tasks)
        else:
            feature_array = F.expr(
                _array_sql(f"float({quoted(name)})" for name in layout.numeric)
            )
            features_df = df.select(
                *passthrough_cols, feature_array.alias("numbers"), label.alias("label")
            ).filter("fold IS NOT NULL")
            get_binned_rows = cache(
                partial(
                    bin_rows, features_df, row_key, num_rows, len(layout.numeric), folds
                )
            )
        yield TrainingSet(
            matrix,
            layout,
            row_key,
            fold_rows,
            num_tasks,
            baseline_rmse,
            totals_col,
            get_binned_rows,
        )
