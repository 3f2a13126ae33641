"""From raw documents to token ids: language filter, line and near-duplicate removal, decontamination, tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlift.llm import stages
from sessionlift.llm.documents import read_table
from sessionlift.storage.scratch import materialize, scratch_scope

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("line_dedup", stages.remove_repeated_lines),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("decontamination", stages.drop_contaminated),
    ("tokenization", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in sequence on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an executor never
    recomputes an earlier stage. Intermediate outputs are cleaned up at the end.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as retain:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return retain(final_stage(spark, docs, sf_dir))
