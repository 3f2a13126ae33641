"""Read a data directory's session exports, either raw or with selected fields parsed from their JSON columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sessionlift.operators.nested import flatten_sessions
from sessionlift.operators.rows import head_rows, union_train_test
from sessionlift.schema import CORE_FIELDS, ROW_ID
from sessionlift.sources.inputs import read_input, read_spread

TRAIN = "sessions_train"
TEST = "sessions_test"
FEED = "session_feed"
LINES = "session_lines"
DEBUG_ROWS = 10_000


def read_raw_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the train and test exports, flagged by ``is_test`` and partitioned for parsing."""
    return union_train_test(
        read_spread(spark, data_dir, TRAIN), read_spread(spark, data_dir, TEST)
    )


def read_first_raw_sessions(
    spark: SparkSession, data_dir: str, num_rows: int = DEBUG_ROWS
) -> DataFrame:
    """Like :func:`read_raw_sessions`, but limited to the first ``num_rows`` sessions of each export.

    Only row ids are ranked. The highest selected id is then pushed down as a filter so the scan skips other files.
    """
    head_dfs = []
    for name in (TRAIN, TEST):
        ids_df = head_rows(
            read_input(spark, data_dir, name).select(ROW_ID), num_rows, [ROW_ID]
        )
        export_df = read_spread(spark, data_dir, name)
        head_dfs.append(
            export_df.filter(export_df[ROW_ID] <= ids_df.groupBy().max().first()[0])
        )
    return union_train_test(*head_dfs)


def select_flat(
    raw_df: DataFrame, columns: Sequence[str], batched: bool = False
) -> DataFrame:
    """Select scalar columns and typed core fields from raw sessions, parsing only the required JSON columns."""
    fields = {name: CORE_FIELDS[name] for name in columns if name in CORE_FIELDS}
    return flatten_sessions(raw_df, fields, batched).select(*columns)


def read_sessions(
    spark: SparkSession, data_dir: str, columns: Sequence[str], table: str | None = None
) -> DataFrame:
    """Apply :func:`select_flat` to one raw session table or, by default, to both exports flagged by ``is_test``."""
    read_fn = (
        read_spread if any(name in CORE_FIELDS for name in columns) else read_input
    )
    if table:
        return select_flat(read_fn(spark, data_dir, table), columns)
    return select_flat(
        union_train_test(
            read_fn(spark, data_dir, TRAIN), read_fn(spark, data_dir, TEST)
        ),
        columns,
    )
