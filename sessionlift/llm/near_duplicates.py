"""Near-duplicate detection based on the exact Jaccard similarity of word shingles."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlift.llm.arrays import (
    to_list_array,
    run_start_mask,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from sessionlift.llm.components import connected_components
from sessionlift.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    NULL_ID_SORT_KEY,
    with_document_key,
    total_text_bytes,
    utf8_bytes,
    select_with_results,
)
from sessionlift.llm.overlap_join import find_spanning_edges
from sessionlift.llm.recurrence import owner, find_duplicate_postings
from sessionlift.llm.shards import Columns, map_shards
from sessionlift.llm.steps import stored_steps
from sessionlift.llm.words import TokenizedTexts, ngram_hashes
from sessionlift.storage.scratch import materialize


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the text index of each hash."""
    words = TokenizedTexts(texts, lower=True)
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    lengths = words.counts + padding
    counts = np.maximum(lengths - shingle_words + 1, 0)
    shingles = ngram_hashes(padded, shingle_words)[
        concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    ].view(np.int64)
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    text_idx = lengths_to_run_ids(counts)
    is_distinct = run_start_mask(shingles) | run_start_mask(text_idx)
    return shingles[is_distinct], text_idx[is_distinct]


def _build_shingle_features(
    keyed_df: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Compute each row's shingle set ``size``, plus ``elements`` and ``digest`` for near-duplicate candidates.

    A set cannot match another if more of its shingles are unique to it than the threshold allows. Sampling a hash range
    slightly wider than that allowance is enough to prune most sets. The remaining sets keep all their shingles.
    """
    sample_percent = min(3 * (100 - min_percent) // 2 + 3, 100)
    max_sampled_hash = (2**64 - 1) * sample_percent // 100 - 2**63

    def build_postings(shard: pa.RecordBatch) -> np.ndarray:
        shingles, text_idx = _shingle_sets(shard["text"], shingle_words)
        is_sampled = shingles <= max_sampled_hash
        return np.column_stack(
            [shingles[is_sampled], shard["owner"].to_numpy()[text_idx[is_sampled]]]
        )

    def compute_features(shard: pa.RecordBatch) -> Columns:
        shingles, text_idx = _shingle_sets(shard["text"], shingle_words)
        sizes = np.bincount(text_idx, minlength=len(shard))
        n_unique = (
            np.bincount(text_idx[shingles <= max_sampled_hash], minlength=len(shard))
            - shard["count"].to_numpy()
        )
        is_candidate = (sizes > 0) & (100 * (sizes - n_unique) >= min_percent * sizes)
        sets = zip(np.split(shingles, lengths_to_offsets(sizes)[1:-1]), is_candidate)
        return {
            **{name: shard[name] for name in ("doc_id", *DOCUMENT_KEY_COLUMNS)},
            "size": sizes,
            "digest": pa.array(
                [
                    xxhash.xxh3_128_digest(hashes) if keep else None
                    for hashes, keep in sets
                ],
                pa.binary(),
            ),
            "elements": to_list_array(
                shingles[is_candidate[text_idx]], sizes * is_candidate
            ),
        }

    shared_counts = materialize(
        find_duplicate_postings(
            keyed_df, total_text_bytes(keyed_df), build_postings, ["owner"]
        )
        .groupBy("owner")
        .count()
    )
    joined = keyed_df.select(
        F.col("doc_id").cast("long"), *DOCUMENT_KEY_COLUMNS, owner(), utf8_bytes()
    ).join(shared_counts, "owner", "left")
    schema = "doc_id long, place long, variant long, size long, digest binary, elements array<long>"
    return map_shards(joined.fillna(0, ["count"]), compute_features, schema)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, min_percent: int, boundary: int | None
) -> DataFrame:
    """Return each row's id, document key and set size, with the smallest document key in its group as ``earliest``."""
    if shingle_words < 1 or not 50 < min_percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be over 50 and at most 100 percent"
        )
    doc_key = F.struct(*DOCUMENT_KEY_COLUMNS)
    with stored_steps(docs.sparkSession) as persist_result:
        features = materialize(
            _build_shingle_features(with_document_key(docs), shingle_words, min_percent)
        )
        singletons = features.filter(F.col("digest").isNull())
        candidates = features.filter(F.col("digest").isNotNull())
        sets = candidates.groupBy("digest", "size").agg(
            F.min(doc_key).alias("name"), F.first("elements").alias("elements")
        )
        sets = materialize(sets.withColumn("node", F.monotonically_increasing_id()))

        roots = connected_components(
            find_spanning_edges(sets, min_percent, boundary)
        ).withColumnRenamed("member", "name")
        group_keys = sets.join(roots, "name", "left").select(
            "digest", F.coalesce("root", "name").alias("earliest")
        )
        grouped = candidates.join(group_keys, "digest").unionByName(
            singletons.withColumn("earliest", doc_key)
        )
        return persist_result(
            grouped.select("doc_id", *DOCUMENT_KEY_COLUMNS, "size", "earliest")
        )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    boundary: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each document is represented by its distinct n-grams of ``shingle_words`` words, or by a single shingle if it is
    shorter. Text is split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. Two
    documents are connected if their Jaccard similarity is at least ``min_percent``, with no false negatives. Identical
    sets are deduplicated before the join. See :mod:`sessionlift.llm.overlap_join` for the join and its ``boundary``.

    Null or blank texts have an empty set and match nothing. A component whose ids are all null has a null id. Sharing
    an id does not connect two rows. Duplicate rows are handled as described in :mod:`sessionlift.llm`, and other
    columns are ignored.
    """
    component_id = F.nullif(F.col("earliest.place"), F.lit(NULL_ID_SORT_KEY)).alias(
        "component_id"
    )
    groups = _assign_duplicate_groups(docs, shingle_words, min_percent, boundary)
    return groups.select("doc_id", F.col("size").alias("n_shingles"), component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest key in each :func:`jaccard_components` group, with all its columns.

    Ties between rows with the same id and text are broken by the sort order of their other columns serialized as JSON.
    Null and blank texts each form their own group.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, min_percent, None)
    canonical_keys = groups.filter(
        F.struct(*DOCUMENT_KEY_COLUMNS) == F.col("earliest")
    ).select(*DOCUMENT_KEY_COLUMNS)
    canonical_df = with_document_key(docs).join(
        canonical_keys, DOCUMENT_KEY_COLUMNS, "left_semi"
    )
    first_row = F.min_by(
        F.struct(*canonical_df.columns),
        F.to_json(F.struct(*canonical_df.drop("text").columns)),
    ).alias("row")
    return select_with_results(
        docs,
        canonical_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(first_row).select("row.*"),
        {},
    )
