"""Pipeline stages that wrap the corpus operators. Each takes a session, the current documents and the data directory.

Stages follow the conventions in :mod:`sessionlift.llm`. All except :func:`tokenize` return exactly their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlift.llm.bpe import decode_ids, encode_texts
from sessionlift.llm.decontamination import decontaminate
from sessionlift.llm.documents import (
    read_table,
    utf8_bytes,
    select_with_results,
    to_working_df,
)
from sessionlift.llm.language_id import (
    UNDETERMINED,
    fit_language_tagger,
    identify_languages,
)
from sessionlift.llm.line_dedup import dedup_lines
from sessionlift.llm.near_duplicates import drop_near_duplicates
from sessionlift.llm.queries import standard_vocabulary


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str, min_share: float = 0.5
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language covering ``min_share`` of its words.

    The tagger is trained on the ``lang`` column of ``docs``, which is left unchanged. If no row is labelled, every
    document that contains a letter is kept.
    """
    tagger = fit_language_tagger(docs)
    if tagger.languages == [UNDETERMINED]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return select_with_results(
        docs,
        identify_languages(to_working_df(docs), tagger).filter(
            F.col("score") >= min_share
        ),
        {},
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate three-line windows, update ``n_chars``, and drop documents that become blank as a result.

    Rows with no lines removed pass through unchanged, even if their text is null or blank.
    """
    working_df = to_working_df(docs)
    is_modified = F.col("n_removed") > 0
    # Filter with explode, since a plain filter would be pushed below the deduplication and make it run twice.
    deduped_df = dedup_lines(working_df).select(
        "*",
        F.explode(F.when(~is_modified | F.col("kept_text").rlike(r"\S"), F.lit([0]))),
    )
    columns = []
    for alias, name in zip(working_df.columns, docs.columns):
        column = F.col("kept_text" if name == "text" else alias)
        if name == "n_chars":
            column = F.when(
                is_modified,
                F.length("kept_text").cast(working_df.schema[alias].dataType),
            ).otherwise(column)
        columns.append(column.alias(name))
    return deduped_df.select(*columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the earliest document of each near-duplicate cluster (Jaccard threshold 0.8 over five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the ``benchmark`` table. Null and empty texts never match.

    The whole document is dropped because the text around a benchmark question often contains its answer.
    """
    overlap_df = decontaminate(
        to_working_df(docs), read_table(spark, data_dir, "benchmark"), window=10
    )
    return select_with_results(docs, overlap_df.filter(F.col("n_hit") == 0), {})


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode back to the text).

    Null text is treated as empty.
    """
    vocabulary = standard_vocabulary(tokenizer_dir)
    token_ids = F.col("token_ids")
    encoded_df = encode_texts(
        to_working_df(docs).withColumn("digest", F.sha2(utf8_bytes(), 256)), vocabulary
    )
    result_cols = {
        "token_ids": token_ids,
        "n_tokens": F.size(token_ids).cast("long"),
        "round_trips": F.sha2(decode_ids(token_ids, vocabulary), 256)
        == F.col("digest"),
    }
    return select_with_results(docs, encoded_df, result_cols)
