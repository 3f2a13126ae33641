"""Look up many categorical columns in a single long-format ``(feature, category, value)`` table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlift.functions.text import literal, quoted, string_array_literal
from sessionlift.operators.joins import (
    join_on_row_key,
    broadcast_limit,
    null_safe_join,
    estimate_row_bytes,
)
from sessionlift.operators.skew import find_hot_keys
from sessionlift.storage.scratch import bucketed, materialize

ENTRY_KEY = ("feature", "category")

_JOINED_BROADCAST_LIMITS = 2
# At about 100 bytes each, hot categories add at most 10% of the broadcast limit.
_LIMIT_BYTES_PER_HOT_CATEGORY = 1024


def unpivot_categories(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """One ``(feature, category)`` row, with the ``keep`` columns, per input row and feature."""
    struct_fields = ", ".join(
        f"{literal(feature)}, string({quoted(feature)})" for feature in features
    )
    struct_df = df.select(*id_cols, F.expr(f"named_struct({struct_fields}) AS _texts"))
    return struct_df.unpivot(
        list(id_cols), [f"_texts.{quoted(feature)}" for feature in features], *ENTRY_KEY
    )


class BatchLookup(NamedTuple):
    """A lookup for an Arrow UDF over ``rows``. ``find`` maps a batch of ``columns`` to one value array per feature."""

    rows: DataFrame
    columns: list[Column]
    find: Callable[..., list[pa.Array]]


class CategoryDictionary:
    """A stored lookup table with one ``value`` per ``feature`` and ``category``. Null is a valid category.

    Each feature's size is estimated once. The smallest features share one broadcast, up to the broadcast limit,
    so their lookups need no shuffle. For larger features, only the hot categories are broadcast. The remaining
    long-tail categories, which have no skew, share one shuffle join on just the row keys and categories. Its result is
    bucketed by row key, so rows from a :func:`~sessionlift.storage.scratch.bucketed` table are never shuffled.

    A small broadcast is joined once per feature. Each join counts the full broadcast against a task's memory, so if
    the total exceeds twice the broadcast limit, all features are looked up in a single Arrow UDF instead.
    """

    def __init__(self, table: DataFrame, value_col: str) -> None:
        self._entries = table.select(*ENTRY_KEY, F.col(value_col).alias("_value"))
        self._bytes = dict(
            self._entries.groupBy("feature")
            .agg(F.sum(estimate_row_bytes(self._entries)))
            .collect()
        )

    def apply(
        self,
        df: DataFrame,
        features: Sequence[str],
        prefix: str,
        row_key: Sequence[str],
    ) -> DataFrame:
        """Add ``<prefix><feature>`` for each feature, null if the row's category is not in the dictionary."""
        limit = broadcast_limit(df.sparkSession)
        value_exprs = {feature: [] for feature in features}
        rows_df, broadcast_entries, broadcast_features, large_features = self._divided(
            df, features, row_key
        )
        for template, feature_group in (
            ("_value_{}", broadcast_features),
            ("_tail[{}]", large_features),
        ):
            for n, feature in enumerate(feature_group, 1):
                value_exprs[feature].append(template.format(n))

        # Skip the join for features with no broadcast entries. Spark would prune them one by one, replanning each time.
        typed_null = (
            f"cast(NULL AS {self._entries.schema['_value'].dataType.simpleString()})"
        )
        output_exprs = (
            f"coalesce({', '.join(exprs) or typed_null}) AS {quoted(prefix + name)}"
            for name, exprs in value_exprs.items()
        )
        total_join_bytes = len(broadcast_features) * sum(
            self._bytes[feature] for feature in broadcast_features
        )
        lookup_fn = (
            _broadcast_lookup
            if total_join_bytes <= _JOINED_BROADCAST_LIMITS * limit
            else _batch_lookup
        )
        return lookup_fn(rows_df, broadcast_features, broadcast_entries).selectExpr(
            *map(quoted, df.columns), *output_exprs
        )

    def batch_search(
        self,
        df: DataFrame,
        features: Sequence[str],
        row_key: Sequence[str],
        num_buckets: int | None = None,
    ) -> BatchLookup:
        """Like :meth:`apply`, but for wide values that the caller's Arrow UDF reduces before they become columns.

        ``num_buckets`` is the bucket count of ``df``, if it differs from the default.
        """
        rows_df, broadcast_entries, _, large_features = self._divided(
            df, features, row_key, num_buckets
        )
        lookup_fn = _build_batch_lookup_fn(features, broadcast_entries)
        num_features = len(features)
        large_indices = list(map(features.index, large_features))

        def find_values(*columns: pa.Array) -> list[pa.Array]:
            values = lookup_fn(*columns[:num_features])
            for index, tail_values in zip(large_indices, columns[num_features:]):
                values[index] = pc.coalesce(
                    values[index], tail_values.cast(values[index].type)
                )
            return values

        tail_cols = (F.expr(f"_tail[{n}]") for n in range(1, len(large_features) + 1))
        return BatchLookup(rows_df, [*_texts(features), *tail_cols], find_values)

    def _divided(
        self,
        df: DataFrame,
        features: Sequence[str],
        row_key: Sequence[str],
        num_buckets: int | None = None,
    ) -> tuple[DataFrame, DataFrame, list[str], list[str]]:
        """Return the rows (with ``_tail`` if needed), the entries to broadcast, their features, and the large features."""
        limit = broadcast_limit(df.sparkSession)
        large_features = self._beyond(limit, features)
        broadcast_features = [
            feature
            for feature in features
            if feature in self._bytes and feature not in large_features
        ]
        rows_df, broadcast_entries = df, self._entries_of(broadcast_features)
        if large_features:
            lookup_keys_df = unpivot_categories(df, large_features, row_key)
            large_entries = self._entries_of(large_features)
            hot_keys_df = F.broadcast(
                materialize(
                    find_hot_keys(
                        lookup_keys_df,
                        ENTRY_KEY,
                        limit // _LIMIT_BYTES_PER_HOT_CATEGORY,
                    )
                )
            )
            broadcast_entries = materialize(
                broadcast_entries.union(
                    null_safe_join(large_entries, hot_keys_df, ENTRY_KEY, "left_semi")
                )
            )
            broadcast_features = sorted(
                row[0]
                for row in broadcast_entries.select("feature").distinct().collect()
            )
            matched_df = null_safe_join(
                null_safe_join(lookup_keys_df, hot_keys_df, ENTRY_KEY, "left_anti"),
                large_entries,
                ENTRY_KEY,
                "inner",
            )
            rows_df = join_on_row_key(
                df,
                _collect_tail_values(matched_df, large_features, row_key, num_buckets),
                row_key,
                "left",
            )
        return rows_df, broadcast_entries, broadcast_features, large_features

    def _beyond(self, limit: int, features: Sequence[str]) -> list[str]:
        """Return the features that do not fit in ``limit`` bytes when added smallest first."""
        sorted_features = sorted(
            features, key=lambda feature: self._bytes.get(feature, 0)
        )
        cumulative_bytes = accumulate(
            self._bytes.get(feature, 0) for feature in sorted_features
        )
        return [
            feature
            for feature, size in zip(sorted_features, cumulative_bytes)
            if size > limit
        ]

    def _entries_of(self, features: list[str]) -> DataFrame:
        return self._entries.filter(F.col("feature").isin(features))


def _collect_tail_values(
    matched_df: DataFrame,
    features: Sequence[str],
    row_key: Sequence[str],
    num_buckets: int | None,
) -> DataFrame:
    """Collect each row's matches into a ``_tail`` map from 1-based feature index to value."""
    map_entry = F.struct(
        F.array_position(string_array_literal(features), F.col("feature")).cast("int"),
        "_value",
    )
    tail_df = matched_df.groupBy(*row_key).agg(
        F.map_from_entries(F.collect_set(map_entry)).alias("_tail")
    )
    return bucketed(tail_df, row_key, num_buckets)


def _broadcast_lookup(
    df: DataFrame, features: Sequence[str], entries: DataFrame
) -> DataFrame:
    """Add ``_value_<n>`` for the n-th feature, using one broadcast join per feature.

    Feature and category form a single join key, so all joins share one build side, which Spark broadcasts once.
    """
    if not features:
        return df
    join_key = F.concat_ws(
        "=",
        F.array_position(string_array_literal(features), F.col("feature")),
        "category",
    )
    lookup_df = F.broadcast(entries.select(join_key, "_value"))
    for n, feature in enumerate(features, 1):
        join_condition = F.expr(f"_key_{n} = concat_ws('=', '{n}', {quoted(feature)})")
        df = df.join(lookup_df.toDF(f"_key_{n}", f"_value_{n}"), join_condition, "left")
    return df


def _texts(features: Sequence[str]) -> list[Column]:
    return [F.expr(f"string({quoted(feature)})") for feature in features]


def _build_batch_lookup_fn(
    features: Sequence[str], entries: DataFrame
) -> Callable[..., list[pa.Array]]:
    """Broadcast the entries and return a function that looks up each string array in its feature's entries."""
    table = entries.toArrow()
    feature_tables = (
        table.filter(pc.equal(table["feature"], feature)) for feature in features
    )
    lookup_arrays = [
        (
            feature_table["category"].combine_chunks(),
            feature_table["_value"].combine_chunks(),
        )
        for feature_table in feature_tables
    ]
    broadcast_arrays = entries.sparkSession.sparkContext.broadcast(lookup_arrays)

    def lookup_batch(*columns: pa.Array) -> list[pa.Array]:
        results = []
        for column, (categories, values) in zip(columns, broadcast_arrays.value):
            # Arrow rebuilds its hash table for every batch, so build it from the smaller side.
            if len(categories) > len(column):
                is_in_batch = pc.is_in(categories, column)
                categories = categories.filter(is_in_batch)
                values = values.filter(is_in_batch)
            results.append(values.take(pc.index_in(column, categories)))
        return results

    return lookup_batch


def _batch_lookup(
    df: DataFrame, features: Sequence[str], entries: DataFrame
) -> DataFrame:
    """Like :func:`_broadcast_lookup`, but with a single Arrow UDF that looks up each column in its feature's entries."""
    lookup_fn = _build_batch_lookup_fn(features, entries)
    field_names = [f"_value_{n}" for n in range(1, len(features) + 1)]

    def look_up(*columns: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(lookup_fn(*columns), field_names)

    value_type = entries.schema["_value"].dataType.simpleString()
    values = F.arrow_udf(
        look_up, ", ".join(f"{name} {value_type}" for name in field_names)
    )(*_texts(features))
    # Expand the struct with a generator so the UDF call appears once in the plan, not once per output column.
    return df.select("*", F.inline_outer(F.array(values)))
