"""Hard negative mining for contrastive training, using a secondary sort.

Scored pairs are encoded as binary keys that sort by anchor, descending score and id. A single shuffle partitions the
keys by anchor and sorts each partition, which is then streamed: each positive defines a score window, and subsequent
negatives are emitted for every window that contains their score. Only the current anchor's windows are held in memory,
never its rows.

Pairs are scored in tiles of anchors and rows. Each tile emits only its local top-k pairs per anchor, which does not
change the result: first its top positives, then its top negatives within the window of each global top positive.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlift.llm.shards import Columns
from sessionlift.llm.steps import stored_steps
from sessionlift.llm.vectors import (
    MAX_CELLS,
    to_padded_matrix,
    is_valid_vector,
    max_vector_length,
    map_tiles,
    deduplicate_by_id,
    quantize_vector,
)
from sessionlift.session import shuffle_partitions
from sessionlift.storage.scratch import materialize

_PAIR_SCHEMA = "anchor_id long, vec_id long, score long"
_MINED_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_SORT_KEY_FORMAT = ">QQ?Q"
_MIN_SCORE = -(2**63)
_SCORE_BATCH_SIZE = 2**18
_ROWS_PER_ANCHOR_IN_TILE = 4


@dataclass(frozen=True)
class MiningConfig:
    """Limits on ``positives`` per anchor and ``negatives`` per positive, and the negatives' relative score range."""

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.min_percent < self.max_percent <= 100
        ):
            raise ValueError(
                "Mining needs a positive, a negative and a range of percentages within 0 to 100"
            )

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive score range for a positive's negatives. It is empty if ``positive_score`` is below 0."""
        return (
            -(-self.min_percent * positive_score // 100),
            self.max_percent * positive_score // 100,
        )


PairMaskFunction = Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[np.ndarray]]


def _select_exact_dtype(anchors: np.ndarray, rows: np.ndarray) -> type:
    """Return the fastest dtype that represents every inner product of these integer vectors exactly."""
    score_bound = (
        np.linalg.norm(anchors, axis=1).max() * np.linalg.norm(rows, axis=1).max()
    )
    if score_bound >= 2**62:
        raise OverflowError(
            "The scores of these vectors may not fit into a long; use a smaller scale"
        )
    return np.float64 if score_bound < 2**52 else np.int64


def _top_k_pairs(
    anchors: pa.Table, rows: pa.Table, wanted: PairMaskFunction, count: int
) -> Columns:
    """Return the tile's top ``count`` rows by score for each anchor and each mask yielded by ``wanted``."""
    rows, dim = rows.sort_by("vec_id"), max_vector_length(
        anchors["vector"], rows["vector"]
    )
    anchor_ids = anchors["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    labels = (
        pa.concat_arrays([*anchors["label"].chunks, *rows["label"].chunks])
        .dictionary_encode()
        .indices.to_numpy()
    )
    anchor_labels, row_labels = np.split(labels, [len(anchors)])
    anchor_matrix, row_matrix = (
        to_padded_matrix(table["vector"], dim, np.int64) for table in (anchors, rows)
    )
    dtype = _select_exact_dtype(anchor_matrix, row_matrix)
    anchor_matrix = anchor_matrix.astype(dtype)
    row_matrix = row_matrix.T.astype(dtype)

    results = []
    batch_size = max(_SCORE_BATCH_SIZE // len(rows), 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(anchors), batch_size)
    ):
        scores = (anchor_matrix[batch] @ row_matrix).astype(np.int64)
        scores[anchor_ids[batch, None] == row_ids] = _MIN_SCORE
        anchor_idx = np.arange(len(scores))
        is_selected = np.zeros(scores.shape, bool)
        for mask in wanted(
            anchors[batch], scores, anchor_labels[batch, None] == row_labels
        ):
            remaining = np.where(mask, scores, _MIN_SCORE)
            for _ in range(count):
                best_idx = anchor_idx, remaining.argmax(axis=1)
                is_selected[best_idx] |= remaining[best_idx] > _MIN_SCORE
                remaining[best_idx] = _MIN_SCORE
        anchor_idx, row_idx = np.nonzero(is_selected)
        results.append(
            (
                anchor_ids[batch][anchor_idx],
                row_ids[row_idx],
                scores[anchor_idx, row_idx],
            )
        )
    return dict(
        zip(("anchor_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )


def _find_positives(
    anchors: DataFrame, rows: DataFrame, config: MiningConfig, block_rows: int
) -> DataFrame:
    """Return each anchor's top same-label rows. Labels are hashed into cells, so few cross-label pairs are scored."""
    num_cells = min(rows.count() // block_rows + 1, MAX_CELLS)
    inputs = (
        df.withColumn("cell", F.pmod(F.hash("label"), F.lit(num_cells)))
        for df in (anchors, rows)
    )
    score_tile = partial(
        _top_k_pairs,
        wanted=lambda _, scores, is_same_label: iter([is_same_label]),
        count=config.positives,
    )
    pairs = map_tiles(
        *inputs, score_tile, _PAIR_SCHEMA, _anchor_block_size(block_rows), block_rows
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        pairs.withColumn("place", rank)
        .filter(F.col("place") <= config.positives)
        .drop("place")
    )


def _find_negative_candidates(
    anchors: DataFrame, rows: DataFrame, config: MiningConfig, block_rows: int
) -> DataFrame:
    """Return each tile's top different-label rows within the window of each of an anchor's ``positive_scores``."""

    def iter_window_masks(
        anchor_batch: pa.Table, scores: np.ndarray, is_same_label: np.ndarray
    ) -> Iterator[np.ndarray]:
        positive_scores = anchor_batch["positive_scores"].to_pylist()
        for i in range(max(map(len, positive_scores))):
            low, high = np.array(
                [
                    config.window(anchor_scores[i % len(anchor_scores)])
                    for anchor_scores in positive_scores
                ]
            ).T
            yield ~is_same_label & (low[:, None] <= scores) & (scores <= high[:, None])

    inputs = (df.withColumn("cell", F.lit(0)) for df in (anchors, rows))
    score_tile = partial(_top_k_pairs, wanted=iter_window_masks, count=config.negatives)
    return map_tiles(
        *inputs, score_tile, _PAIR_SCHEMA, _anchor_block_size(block_rows), block_rows
    )


def _anchor_block_size(block_rows: int) -> int:
    return max(block_rows // _ROWS_PER_ANCHOR_IN_TILE, 1)


def encode_sort_key(is_negative: bool) -> Column:
    """Encode a pair as bytes that sort by ``anchor_id``, descending ``score``, positives first, then ``vec_id``.

    Positives sort first on tied scores because a window's upper bound can equal the positive's own score.
    """

    def to_sortable_bytes(value: Column) -> Column:
        return F.unhex(F.lpad(F.hex(value.bitwiseXOR(F.lit(_MIN_SCORE))), 16, "0"))

    prefix_columns = F.col("anchor_id"), F.bitwise_not("score")
    return F.concat(
        *map(to_sortable_bytes, prefix_columns),
        F.lit(bytes([is_negative])),
        to_sortable_bytes(F.col("vec_id")),
    ).alias("key")


def mine_sorted_pairs(
    keys: Iterable[bytes], config: MiningConfig
) -> Iterator[tuple[int, ...]]:
    """Yield result rows from a stream of :func:`encode_sort_key` values sorted in ascending order."""
    anchor_id, windows, negative_counts = None, [], []
    for key in keys:
        anchor_bits, score_bits, is_negative, id_bits = struct.unpack(
            _SORT_KEY_FORMAT, key
        )
        score = ~(score_bits + _MIN_SCORE)
        vec_id = id_bits + _MIN_SCORE
        if anchor_bits + _MIN_SCORE != anchor_id:
            anchor_id = anchor_bits + _MIN_SCORE
            windows = []
            negative_counts = []
        if is_negative:
            for i, (positive_id, positive_score, low, high) in enumerate(windows):
                if low <= score <= high and negative_counts[i] < config.negatives:
                    negative_counts[i] += 1
                    yield anchor_id, positive_id, negative_counts[
                        i
                    ], vec_id, positive_score, score
        elif len(windows) < config.positives:
            windows.append((vec_id, score, *config.window(score)))
            negative_counts.append(0)


def _prepare_labelled_vectors(df: DataFrame, scale: int) -> DataFrame:
    valid_df = df.filter(is_valid_vector() & F.col("label").isNotNull())
    return materialize(
        deduplicate_by_id(
            valid_df, label=F.col("label").cast("string"), vector=quantize_vector(scale)
        )
    )


def mine_hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    config: MiningConfig = MiningConfig(),
    scale: int = 256,
    block_rows: int = 8192,
) -> DataFrame:
    """For each anchor-positive pair, find the top different-label rows that score slightly below the positive.

    Both inputs need ``vec_id``, ``label`` and ``embedding`` columns. Embeddings are quantized by multiplying by
    ``scale`` and flooring, so each score (the inner product with the anchor) is an exact integer. Rows are ranked by
    descending score, with ties broken by the smaller id. An anchor's positives are the top-ranked rows with the same
    label, excluding itself. Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, a null label or an invalid vector are dropped, and the rest are deduplicated by id. No output
    is produced for an anchor without positives, a positive with a score below 0 or an empty window, or an empty input.
    Other columns are ignored. ``block_rows`` sets the number of rows per tile and does not affect the result.
    """
    spark = rows.sparkSession
    with stored_steps(spark) as persist_result:
        rows, anchors = _prepare_labelled_vectors(
            rows, scale
        ), _prepare_labelled_vectors(anchors, scale)
        positives = materialize(_find_positives(anchors, rows, config, block_rows))
        positives_by_anchor = positives.filter(F.col("score") >= 0).groupBy(
            F.col("anchor_id").alias("vec_id")
        )
        anchors_with_scores = materialize(
            anchors.join(
                positives_by_anchor.agg(
                    F.collect_set("score").alias("positive_scores")
                ),
                "vec_id",
            )
        )
        negatives = _find_negative_candidates(
            anchors_with_scores, rows, config, block_rows
        )
        keys = positives.select(encode_sort_key(is_negative=False)).union(
            negatives.select(encode_sort_key(is_negative=True))
        )

        sorted_rdd = keys.rdd.map(
            lambda row: (bytes(row[0]), None)
        ).repartitionAndSortWithinPartitions(
            shuffle_partitions(spark), lambda key: zlib.crc32(key[:8])
        )
        mined_rdd = sorted_rdd.mapPartitions(
            lambda pairs: mine_sorted_pairs((key for key, _ in pairs), config)
        )
        return persist_result(
            spark.createDataFrame(mined_rdd, _MINED_SCHEMA, verifySchema=False)
        )
