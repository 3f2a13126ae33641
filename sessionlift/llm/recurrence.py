"""Duplicate hash detection across a corpus. Both deduplicators use it to prune candidates that cannot match."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlift.llm.arrays import from_binary_array
from sessionlift.llm.documents import DOCUMENT_KEY_COLUMNS, utf8_bytes
from sessionlift.llm.shards import (
    BUCKET_SCHEMA,
    Columns,
    arrow_schema,
    to_record_batch,
    bucketed,
    map_shards,
)
from sessionlift.session import shuffle_partitions

# A word takes at least two bytes and yields at most one posting, so this bounds the postings per bucket.
_TEXT_BYTES_PER_BUCKET = 16 * 2**20
_MIN_OCCURRENCES = 2


def owner() -> Column:
    """Hash the document key into a surrogate key. Documents that collide only receive each other's postings too."""
    return F.xxhash64(*DOCUMENT_KEY_COLUMNS).alias("owner")


def find_duplicate_postings(
    docs: DataFrame,
    corpus_bytes: int,
    build_postings: Callable[[pa.RecordBatch], np.ndarray],
    fields: list[str],
) -> DataFrame:
    """Return the postings whose hash occurs more than once, as long columns named by ``fields``.

    ``build_postings`` maps a shard of ``owner`` and ``text`` to a matrix with one posting per row: its hash, its owner
    and any extra fields. Each shard sends at most two postings per hash to that hash's bucket, which is enough to
    detect a duplicate. The rest are known duplicates and are bucketed by owner instead, which avoids hot keys.
    """
    n_buckets = max(
        2 * shuffle_partitions(docs.sparkSession),
        corpus_bytes // _TEXT_BYTES_PER_BUCKET,
    )
    schema = ", ".join(f"{name} long" for name in fields)
    output_schema = arrow_schema(schema)

    def bucket_postings(shard: pa.RecordBatch) -> Columns:
        postings = build_postings(shard)
        order = np.argsort(postings[:, 0], kind="stable")
        hashes = postings[order, 0]
        known_duplicates = order[_MIN_OCCURRENCES:][
            hashes[_MIN_OCCURRENCES:] == hashes[:-_MIN_OCCURRENCES]
        ]
        bucket_ids = (postings[:, 0] >> 16) % n_buckets
        bucket_ids[known_duplicates] = -1 - postings[known_duplicates, 1] % n_buckets
        return bucketed(postings, bucket_ids)

    def select_duplicates(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        postings = from_binary_array(table["records"], np.int64).reshape(
            -1, 1 + len(fields)
        )
        if key[0].as_py() >= 0:
            _, group_ids, counts = np.unique(
                postings[:, 0], return_inverse=True, return_counts=True
            )
            postings = postings[counts[group_ids] > 1]
        return pa.Table.from_batches(
            [to_record_batch(dict(zip(fields, postings.T[1:])), output_schema)]
        )

    # Sort so that a retried task forms the same shards and sends the same postings to the hash buckets.
    texts = docs.select(owner(), utf8_bytes()).sortWithinPartitions("owner")
    return (
        map_shards(texts, bucket_postings, BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(select_duplicates, schema)
    )
