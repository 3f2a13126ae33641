"""Queries that run each corpus operator on a data directory, returning counts and digests instead of long texts.

The directory contains the Parquet tables ``documents``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlift.llm.bpe import Vocabulary, decode_ids, encode_texts
from sessionlift.llm.decontamination import decontaminate
from sessionlift.llm.documents import read_table
from sessionlift.llm.hard_negatives import MiningConfig, mine_hard_negatives
from sessionlift.llm.language_id import fit_language_tagger, identify_languages
from sessionlift.llm.language_model import fit_language_model, score_texts
from sessionlift.llm.licenses import scan_licenses
from sessionlift.llm.line_dedup import dedup_lines
from sessionlift.llm.near_duplicates import jaccard_components
from sessionlift.llm.neighbours import build_index, nearest_neighbours
from sessionlift.llm.quality import evaluate_repetition
from sessionlift.llm.substring_dedup import dedup_substrings
from sessionlift.llm.vectors import is_valid_vector, quantize_vector
from sessionlift.llm.warc import read_warc, resolve_revisits, write_warc
from sessionlift.llm.whitening import fit_whitening, identity_error, whiten
from sessionlift.storage.scratch import materialize, scratch_path


@cache
def standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the BPE ranks in ``byte_bpe_50k.tiktoken`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_cols: str | Column
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag the documents in the holdout fold, assigned by the CRC32 of ``doc_id``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    result = dedup_lines(_read_documents(spark, data_dir), window=3)
    return result.select("doc_id", "n_lines", "n_removed", "kept_text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model trained on six sevenths of the corpus."""
    docs = _read_documents(spark, data_dir, _is_held_out(7, 2))
    return score_texts(docs, fit_language_model(docs.filter(~F.col("held_out"))))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage of 20 or more words, and hash the rest."""
    result = dedup_substrings(_read_documents(spark, data_dir), window=20)
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("kept_text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " "
        )
    )
    return result.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a tagger trained on the labels of two thirds of the corpus."""
    docs = _read_documents(spark, data_dir, "lang", _is_held_out(3, 1))
    result = identify_languages(
        docs, fit_language_tagger(docs.filter(~F.col("held_out")))
    )
    return result.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 over four-word shingles."""
    return jaccard_components(
        _read_documents(spark, data_dir), shingle_words=4, min_percent=85
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and hash the ids of the matched items."""
    result = decontaminate(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window=10,
    )
    return result.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it is kept.

    ``base_failed`` flags the documents that fail the minimum length or the repeated-word ratio check.
    """
    result = evaluate_repetition(
        _read_documents(spark, data_dir),
        min_repeat=5,
        min_words=10,
        max_covered_percent=20,
    )
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return result.select(
        "doc_id",
        *count_cols,
        base_failed.alias("base_failed"),
        "kept",
        "longest_repeat",
    )


def detected_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license with its Dice coefficient, and all licenses detected in it."""
    result = scan_licenses(_read_documents(spark, data_dir))
    return result.select(
        "doc_id",
        "license",
        "dice",
        F.array_join("license_matches.license", ",").alias("licenses"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, read them back and summarize the records.

    The files go to the new directory ``output`` if given, and to a scratch path otherwise.
    """
    warc_dir = output or scratch_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), warc_dir, min_revisit_bytes=100)
    metrics = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = read_warc(spark, warc_dir, metrics).select(
        "record_id", "record_type", "refers_to", "page_id", *metrics
    )
    refers_to = F.col("original_page_id").alias("refers_to")
    return resolve_revisits(records, list(metrics)).select(
        "page_id", *metrics, "record_type", refers_to
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and of the decoded bytes."""
    vocabulary = standard_vocabulary(tokenizer_dir)
    token_ids = F.col("token_ids")
    return encode_texts(
        _read_documents(spark, data_dir), vocabulary, packed=True
    ).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def _exact_squared_deviation(train_df: DataFrame, n_rows: int) -> Column:
    """Return the squared norm of ``n_rows * embedding - sum(training embeddings)``, or null if it overflows a long."""
    totals = (
        train_df.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .orderBy("pos")
        .collect()
    )
    sums = F.array(*(F.lit(total) for _, total in totals)).cast("array<long>")
    zero = F.lit(0).cast("long")

    def squared_diff(value: Column, total: Column) -> Column:
        difference = F.try_subtract(
            F.try_multiply(F.coalesce(value, zero), F.lit(n_rows)), total
        )
        return F.try_multiply(difference, difference)

    return F.aggregate(
        F.zip_with("embedding", sums, squared_diff),
        zero,
        lambda acc, x: F.try_add(acc, x),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each quantized embedding onto the top four principal components, and report fit quality metrics.

    The model is fitted on the distinct quantized embeddings.
    """
    valid_df = read_table(spark, data_dir, "embeddings").filter(is_valid_vector())
    quantized_df = valid_df.select("vec_id", quantize_vector(256).alias("embedding"))
    train_df = materialize(quantized_df.select("embedding").distinct())
    model = fit_whitening(train_df, components=4)
    variance_ratios = F.array(*map(F.lit, model.explained.tolist())).cast(
        "array<double>"
    )
    whitened_df = whiten(quantized_df, model).withColumn(
        "deviation", _exact_squared_deviation(train_df, model.rows)
    )
    return whitened_df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(variance_ratios, "index").alias("explained"),
        F.lit(identity_error(whiten(train_df, model))).alias("identity_error"),
    )


def mine_sampled_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine three hard negatives from all rows for each of the five positives of every 50th labelled embedding."""
    config = MiningConfig(positives=5, negatives=3, min_percent=50, max_percent=95)
    return mine_hard_negatives(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), config, scale=256
    )


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`mine_sampled_negatives` on the ``embeddings`` table."""
    return mine_sampled_negatives(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours, by inner product, of every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = build_index(embeddings, max_neighbours=20)
    return nearest_neighbours(
        index, embeddings.filter(F.col("vec_id") % 20 == 0), neighbours=20
    )
