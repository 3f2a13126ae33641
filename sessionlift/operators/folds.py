"""Cross-validation fold assignment, with folds numbered from 1.

Rows or groups are ordered by a seeded hash of their key and assigned round-robin. Fold sizes therefore differ by at
most one, and the result depends only on the keys, not on the table's physical layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlift.operators.joins import lookup_join
from sessionlift.operators.windows import with_position
from sessionlift.storage.scratch import materialize

FOLD_SEED = 47


def _round_robin_fold(index: Column, k: int) -> Column:
    if k < 2:
        raise ValueError(f"Validation needs at least two folds, not {k}")
    return (F.pmod(index, F.lit(k)) + 1).cast("int")


def stratified_kfold(
    df: DataFrame,
    strata: Sequence[str],
    row_key: Sequence[str],
    k: int = 5,
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Add a random ``fold`` that is balanced within every combination of ``strata``."""
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), *row_key))
    ranked = with_position(hashed, ["_draw", *row_key], "_position", keys=strata)
    return ranked.withColumn("fold", _round_robin_fold(F.col("_position"), k)).drop(
        "_draw", "_position"
    )


def shuffled_kfold(
    df: DataFrame, row_key: Sequence[str], k: int = 5, seed: int = FOLD_SEED
) -> DataFrame:
    """Add a random ``fold``, distributing rows evenly across folds."""
    return stratified_kfold(df, [], row_key, k, seed)


def group_kfold(
    df: DataFrame,
    keys: Sequence[str],
    k: int = 10,
    seed: int = FOLD_SEED,
    only: Column | None = None,
    exact: bool = True,
    reused: bool = False,
) -> DataFrame:
    """Add a ``fold`` that keeps each group's rows together, distributing groups evenly across folds.

    Rows that do not satisfy ``only``, such as test rows, are excluded from balancing and get a null fold. With
    ``exact=False``, the fold is a hash of the key: it is only approximately balanced, but needs no shuffle and is
    stable as groups are added. See :func:`~sessionlift.operators.joins.lookup_join` for ``reused``.
    """
    is_included = F.lit(True) if only is None else only
    if not exact:
        return df.withColumn(
            "fold",
            F.when(is_included, _round_robin_fold(F.xxhash64(F.lit(seed), *keys), k)),
        )
    groups = materialize(df.filter(is_included).select(*keys).distinct())
    assigned = lookup_join(
        df, shuffled_kfold(groups, keys, k, seed), keys, reused=reused
    )
    return assigned.withColumn("fold", F.when(is_included, F.col("fold")))
