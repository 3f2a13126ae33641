"""Byte-level byte-pair encoding (BPE) and decoding as Spark higher-order functions over literal lookup tables."""

from __future__ import annotations

import base64
import json
from array import array
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionlift.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_run_ids,
)
from sessionlift.llm.documents import (
    total_text_bytes,
    utf8_bytes,
    select_with_results,
    to_working_df,
)
from sessionlift.llm.shards import Columns, map_shards
from sessionlift.llm.steps import concat_binary, let, packed_literal

# Matches contractions; runs of letters, digits or symbols with an optional leading space; and runs of whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_COMMON_WORD_BYTES = 32
_SAMPLE_BYTES_PER_COMMON_WORD = 200
_MAX_COMMON_WORD_TASKS = 64
# Long words are encoded in windows. Tokens that start near the end of a window are deferred to the next one.
_WINDOW_BYTES, _SETTLED_BYTES = 128, 96
_BUCKET_SHIFT = 7
_OFFSET_SHIFT = 24
_RANK_SHIFT = 32
_NO_ID, _NO_RANK = 2**_OFFSET_SHIFT - 1, 2**62
_RANK_MAP_TYPE = "array<map<long, long>>"
_SPLIT_SCHEMA = "words array<array<smallint>>, word_numbers array<int>, known_runs array<array<int>>"
_PACKED_SCHEMA = ", packed_runs array<binary>"


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary that maps each token id to its bytes and each id pair to its merged id, which is also its rank."""

    pieces: dict[int, bytes]
    merges: dict[tuple[int, int], int]

    @property
    def id_mask(self) -> int:
        """Bitmask wide enough for every token id."""
        return 2 ** max(self.pieces).bit_length() - 1

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary, recovering each token's merge pair by applying the lower-ranked merges to its bytes."""
        if (
            any(bytes([value]) not in ranks for value in range(256))
            or max(ranks.values()) >= _NO_ID
        ):
            raise ValueError(
                f"Every single byte needs a rank, and every rank must be below {_NO_ID}"
            )
        merges = {}
        for piece, rank in ranks.items():
            parts = [piece[index : index + 1] for index in range(len(piece))]
            while len(parts) > 2:
                pair_ranks = [
                    ranks.get(left + right, rank)
                    for left, right in zip(parts, parts[1:])
                ]
                if min(pair_ranks) >= rank:
                    raise ValueError(
                        f"Token {rank} is not a merge of two tokens of lower rank"
                    )
                index = pair_ranks.index(min(pair_ranks))
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            if len(parts) == 2:
                merges[ranks[parts[0]], ranks[parts[1]]] = rank
        return cls({rank: piece for piece, rank in ranks.items()}, merges)

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a rank file with one base64 token and its rank per line. Only the driver needs access to the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(piece): int(rank) for piece, rank in lines}
        )


def _constant_literal(value: Any, data_type: str) -> Column:
    """Build a large constant as a single expression that the optimizer constant-folds into a literal."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _get_token_id(cell: Column) -> Column:
    return cell.bitwiseAND(_NO_ID)


def _get_byte_offset(cell: Column) -> Column:
    return F.shiftright(cell, _OFFSET_SHIFT).bitwiseAND(_WINDOW_BYTES - 1)


def _serialize_tokens(tokens: Column) -> Column:
    """Serialize token ids to a string.

    Spark copies an ``aggregate`` accumulator at every step unless it is binary, so large ones are stored serialized.
    """
    return F.concat(
        F.lit("<"), F.array_join(tokens.cast("array<string>"), "><"), F.lit(">")
    )


def _deserialize_tokens(text: Column) -> Column:
    return F.regexp_extract_all(text.cast("string"), F.lit("[0-9]+"), 0).cast(
        "array<long>"
    )


class _BpeMerger:
    """Applies BPE merges to one word, represented as an array of bit-packed longs (*cells*).

    Each cell holds ``merge rank with the next token | byte offset | token id``, so the minimum cell is the next merge.
    ``rank_table`` is the lookup table built by :meth:`rank_map`.
    """

    def __init__(self, rank_table: Column, vocabulary: Vocabulary) -> None:
        self._table = rank_table
        self._mask = vocabulary.id_mask

    @staticmethod
    def rank_map(vocabulary: Vocabulary) -> Column:
        """Build the rank lookup table as a literal array of hash buckets, because Spark scans maps linearly.

        There is one bucket per possible id, so the left id uniquely identifies a pair within its bucket.
        """
        buckets = defaultdict(dict)
        mask = vocabulary.id_mask
        for (left, right), rank in vocabulary.merges.items():
            buckets[(left << _BUCKET_SHIFT ^ right) & mask][left] = rank << _RANK_SHIFT
        rank_table = _constant_literal(
            list(map(buckets.get, range(mask + 1))), "array<map<string, long>>"
        )
        return packed_literal(rank_table.cast(_RANK_MAP_TYPE))

    def _rank(self, left: Column, right: Column) -> Column:
        return self._table[
            F.shiftleft(left, _BUCKET_SHIFT).bitwiseXOR(right).bitwiseAND(self._mask)
        ][left]

    def _ranked(self, cell: Column, next_token: Column) -> Column:
        """Set the rank bits of an unranked cell to the rank of merging its token with ``next_token``."""
        return F.coalesce(
            self._rank(_get_token_id(cell), next_token), F.lit(_NO_RANK)
        ).bitwiseOR(cell)

    def _merge(self, cells: Column, min_cell: Column) -> Column:
        """Merge ``min_cell`` with the next cell and return the updated array."""
        merged_id = F.shiftright(min_cell, _RANK_SHIFT)
        offset_and_id_mask = 2**_RANK_SHIFT - 1
        merged_cell = min_cell.bitwiseAND(offset_and_id_mask - _NO_ID).bitwiseOR(
            merged_id
        )

        def update_cell(cell: Column, index: Column) -> Column:
            return (
                F.when(
                    cells[index] == min_cell,
                    self._ranked(merged_cell, _get_token_id(F.get(cells, index + 2))),
                )
                .when(
                    cells[index + 1] == min_cell,
                    self._ranked(cell.bitwiseAND(offset_and_id_mask), merged_id),
                )
                .otherwise(cell)
            )

        return F.transform(F.array_remove(cells, min_cell), update_cell)

    def _folded_cells(self, ids: Column) -> Column:
        """Return the fully merged cells, applying one merge per step and recomputing only the two adjacent ranks."""

        def build_cell(token: Column, offset: Column) -> Column:
            return self._ranked(
                F.shiftleft(offset, _OFFSET_SHIFT).bitwiseOR(token),
                F.get(ids, offset + 1),
            )

        def merge_step(cells: Column, _: Column) -> Column:
            min_cell = F.array_min(cells)
            return F.when(
                min_cell < _NO_RANK,
                let(min_cell, lambda cell: self._merge(cells, cell)),
            ).otherwise(cells)

        return F.aggregate(ids, F.transform(ids, build_cell), merge_step)

    def fold_short(self, ids: Column) -> Column:
        """Encode a word that fits in a single window."""
        return F.transform(self._folded_cells(ids), _get_token_id)

    def fold_long(self, ids: Column) -> Column:
        """Encode a word of any length using overlapping windows, each starting at the last committed token.

        A token sequence is correct if and only if every adjacent pair is the encoding of its own bytes. Windows can
        therefore be concatenated if each reproduces the token it started at. Otherwise, this falls back to encoding
        the whole word at once.
        """

        def build_state(
            committed: Column, start: Column, first_token: Column
        ) -> Column:
            return F.struct(
                committed.alias("settled"),
                start.cast("int").alias("start"),
                first_token.alias("first"),
            )

        def process_window(state: Column, _: Column) -> Column:
            start = state["start"]
            is_last_window = start + _WINDOW_BYTES >= F.size(ids)

            def commit_tokens(cells: Column) -> Column:
                last_cell = F.element_at(cells, -1)
                needs_fallback = (_get_token_id(cells[0]) != state["first"]) | (
                    ~is_last_window & (F.size(cells) == 1)
                )
                next_start = (
                    F.when(needs_fallback, -1)
                    .when(is_last_window, F.size(ids))
                    .otherwise(start + _get_byte_offset(last_cell))
                )
                tokens = _serialize_tokens(
                    F.transform(F.slice(cells, 1, F.size(cells) - 1), _get_token_id)
                )
                return build_state(
                    F.concat(state["settled"], tokens.cast("binary")),
                    next_start,
                    _get_token_id(last_cell),
                )

            window = F.transform(
                F.sequence(start, F.least(start + _WINDOW_BYTES, F.size(ids)) - 1),
                lambda i: ids[i],
            )
            merged_cells = let(window, self._folded_cells)
            cells_to_commit = F.filter(
                merged_cells,
                lambda cell: is_last_window
                | (_get_byte_offset(cell) <= _SETTLED_BYTES),
            )
            return F.when(
                start.between(0, F.size(ids) - 1), let(cells_to_commit, commit_tokens)
            ).otherwise(state)

        def finish(state: Column) -> Column:
            tokens = F.concat(
                _deserialize_tokens(state["settled"]), F.array(state["first"])
            )
            return F.when(state["start"] < 0, self._fold_whole(ids)).otherwise(tokens)

        return F.aggregate(
            ids,
            build_state(F.lit(b""), F.lit(0), F.lit(None).cast("long")),
            process_window,
            finish,
        )

    def _fold_whole(self, ids: Column) -> Column:
        """Encode a word without windowing, merging all occurrences of one pair per step.

        This uses string replacement, which proceeds left to right just as BPE merges do.
        """

        def find_best_pair(tokens: Column) -> Column:
            def rank_pair(left: Column, position: Column) -> Column:
                return self._rank(left, F.get(tokens, position + 1)).bitwiseOR(position)

            return F.struct(
                tokens.alias("ids"),
                F.array_min(F.transform(tokens, rank_pair)).alias("best"),
            )

        def merge_step(state: Column, _: Column) -> Column:
            return F.when(state["done"], state).otherwise(
                let(
                    let(_deserialize_tokens(state["text"]), find_best_pair),
                    merge_best_pair,
                )
            )

        def merge_best_pair(ranked: Column) -> Column:
            text = _serialize_tokens(ranked["ids"])
            best = ranked["best"]
            pair = F.slice(ranked["ids"], best.bitwiseAND(2**31 - 1).cast("int") + 1, 2)
            merged = F.replace(
                text,
                _serialize_tokens(pair),
                _serialize_tokens(F.array(F.shiftright(best, _RANK_SHIFT))),
            )
            return F.struct(
                F.coalesce(merged, text).cast("binary").alias("text"),
                best.isNull().alias("done"),
            )

        initial_state = F.struct(
            _serialize_tokens(ids).cast("binary").alias("text"),
            F.lit(False).alias("done"),
        )
        return F.aggregate(
            ids,
            initial_state,
            merge_step,
            lambda state: _deserialize_tokens(state["text"]),
        )


def encode_words(words: Column, vocabulary: Vocabulary) -> Column:
    """Encode an array of words, each given as an array of byte values, into one array of token ids per word."""
    piece_to_id = {piece: token for token, piece in vocabulary.pieces.items()}
    byte_ids = _constant_literal(
        [piece_to_id[bytes([value])] for value in range(256)], "array<long>"
    )

    def encode_word(word: Column, merger: _BpeMerger) -> Column:
        def apply_merges(ids: Column) -> Column:
            return F.when(
                F.size(ids) <= _WINDOW_BYTES, merger.fold_short(ids)
            ).otherwise(merger.fold_long(ids))

        return let(F.transform(word, lambda value: byte_ids[value]), apply_merges)

    def encode_all(rank_table: Column) -> Column:
        return F.transform(
            words, lambda word: encode_word(word, _BpeMerger(rank_table, vocabulary))
        )

    return let(_BpeMerger.rank_map(vocabulary), encode_all).cast("array<array<int>>")


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that follows a visible ASCII character; return the chunks and the count per text.

    No match of the split pattern crosses a chunk boundary, so the regex only has to run once per distinct chunk.
    """
    text_bytes = from_binary_array(texts, np.uint8)
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = (text_bytes[1:] == ord(" ")) & (
        text_bytes[:-1].view(np.int8) > ord(" ")
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(chunk_offsets) - 1,
        [None, *map(pa.py_buffer, (chunk_offsets, text_bytes))],
    )
    return chunks.dictionary_encode(), np.diff(
        np.searchsorted(chunk_offsets, text_offsets)
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Apply the split pattern; return the distinct words, each match's word index and the match count per text."""
    chunks, chunks_per_text = _split_into_chunks(texts)
    is_word = pc.match_substring_regex(chunks.dictionary, "^ ?[A-Za-z]+$").to_numpy(
        zero_copy_only=False
    )
    regex_words = []
    words_per_chunk = array("i", [1]) * int(is_word.sum())
    find_words = regex.compile(SPLIT_PATTERN).findall
    for chunk in chunks.dictionary.filter(~is_word).to_numpy(zero_copy_only=False):
        chunk_words = find_words(chunk.decode(errors="replace"), concurrent=False)
        regex_words += chunk_words
        words_per_chunk.append(len(chunk_words))
    word_arrays = chunks.dictionary.filter(is_word), pa.array(regex_words, pa.string())
    words = pa.concat_arrays(
        [part.cast(pa.binary()) for part in word_arrays]
    ).dictionary_encode()
    chunk_positions = (
        np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word)) - 1
    )
    matches = to_list_array(words.indices, np.asarray(words_per_chunk)).take(
        chunk_positions[chunks.indices.to_numpy()]
    )
    words_per_text = np.diff(
        matches.offsets.to_numpy()[lengths_to_offsets(chunks_per_text)]
    )
    return words.dictionary, matches.flatten().to_numpy(), words_per_text


def _to_byte_arrays(words: pa.Array) -> pa.ListArray:
    return to_list_array(
        from_binary_array(words, np.uint8), pc.binary_length(words).to_numpy()
    )


def _build_common_word_cache(
    texts_df: DataFrame, vocabulary: Vocabulary, limit: int
) -> tuple[pa.Array, pa.Array]:
    """Return up to ``limit`` of the most frequent short words in a sample of the texts, and their token ids."""

    def count_words(shard: pa.RecordBatch) -> Columns:
        words, word_indices, _ = _pretokenize(shard["text"])
        return {"word": words, "seen": np.bincount(word_indices)}

    def add_byte_arrays(shard: pa.RecordBatch) -> Columns:
        return {"word": shard["word"], "bytes": _to_byte_arrays(shard["word"])}

    sample_df = texts_df.sample(
        min(
            1.0,
            _SAMPLE_BYTES_PER_COMMON_WORD * limit / max(total_text_bytes(texts_df), 1),
        ),
        seed=0,
    )
    partial_counts_df = map_shards(sample_df, count_words, "word binary, seen long")
    word_counts_df = (
        partial_counts_df.filter(F.length("word") <= _COMMON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("seen").alias("seen"))
    )
    top_words_df = word_counts_df.orderBy(F.desc("seen"), "word").limit(limit)
    repartitioned_df = top_words_df.repartition(
        min(
            texts_df.sparkSession.sparkContext.defaultParallelism,
            _MAX_COMMON_WORD_TASKS,
        )
    )
    word_bytes_df = map_shards(
        repartitioned_df, add_byte_arrays, "word binary, bytes array<smallint>", "word"
    )
    encoded = word_bytes_df.select(
        "word", encode_words(F.array("bytes"), vocabulary)[0].alias("ids")
    ).toArrow()
    return encoded["word"].combine_chunks(), encoded["ids"].combine_chunks()


def _split_by_common_words(
    texts: pa.Array, common_words: pa.Array, common_ids: pa.Array
) -> Columns:
    """Split each text into cached token ids and uncached words.

    ``words`` holds the text's distinct uncached words, ``word_numbers`` indexes into them in text order, and
    ``known_runs`` holds the cached token ids before, between and after them.
    """
    words, word_indices, words_per_text = _pretokenize(texts)
    # Building the hash table costs more than probing it, so build it from the smaller side: the shard's words.
    cache_indices = np.full(len(words) + 1, -1)
    cache_indices[pc.index_in(common_words, words).fill_null(len(words)).to_numpy()] = (
        np.arange(len(common_words))
    )
    cached_ids = common_ids.take(pa.array(cache_indices, mask=cache_indices < 0)).take(
        word_indices
    )
    text_offsets = lengths_to_offsets(words_per_text)
    miss_positions = np.flatnonzero((cache_indices < 0)[word_indices])
    misses_per_text = np.diff(np.searchsorted(miss_positions, text_offsets))
    text_indices = lengths_to_run_ids(misses_per_text)
    text_word_keys, key_indices = np.unique(
        text_indices * len(words) + word_indices[miss_positions], return_inverse=True
    )
    key_offsets = np.searchsorted(
        text_word_keys, np.arange(len(text_offsets)) * len(words)
    )
    run_offsets = cached_ids.offsets.to_numpy()[
        np.sort(np.append(text_offsets, miss_positions))
    ]
    return {
        "words": to_list_array(
            _to_byte_arrays(words.take(text_word_keys % max(len(words), 1))),
            np.diff(key_offsets),
        ),
        "word_numbers": to_list_array(
            key_indices - key_offsets[text_indices], misses_per_text
        ),
        "known_runs": to_list_array(
            to_list_array(cached_ids.flatten(), np.diff(run_offsets)),
            misses_per_text + 1,
        ),
    }


def _pack_known_runs(known_runs: pa.ListArray) -> pa.ListArray:
    runs = known_runs.values
    packed = to_binary_array(
        runs.values.to_numpy().astype("<i4", copy=False),
        np.diff(runs.offsets.to_numpy()),
    )
    return pa.ListArray.from_arrays(known_runs.offsets, packed)


def _interleave_runs_and_words(runs: Column, words: Column) -> Column:
    """Restore text order by interleaving ``runs`` with the ``words`` indexed by the ``word_numbers`` column."""

    def interleave(distinct_words: Column) -> Column:
        def get_segment(position: Column) -> Column:
            index = F.shiftright(position, 1)
            return F.when(position.bitwiseAND(1) == 0, runs[index]).otherwise(
                distinct_words[F.col("word_numbers")[index]]
            )

        return F.transform(
            F.sequence(F.lit(0), 2 * F.size("word_numbers")), get_segment
        )

    return let(words, interleave)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    common_words: int = 400_000,
    packed: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, encoding each :data:`SPLIT_PATTERN` match separately with no special tokens.

    Merges are applied to distinct words only. Up to ``common_words`` frequent short words are encoded once and
    broadcast as a cache, which does not affect the result. All other words are encoded once per text, so no text is
    shuffled, no row is larger than its document, and each task needs just one Python worker, for the split pattern.
    ``packed`` adds ``packed_ids`` in the :func:`pack_ids` format, concatenated from whole runs of words rather than
    one id at a time.

    A null or empty text produces no ids. See :mod:`sessionlift.llm` for how duplicate rows and other columns are
    handled.
    """
    working_df = to_working_df(docs).withColumn("text", utf8_bytes())
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        _build_common_word_cache(working_df.select("text"), vocabulary, common_words)
    )
    passthrough_schema = working_df.drop("text").schema.toNullable()
    schema = StructType(
        [
            *passthrough_schema,
            *StructType.fromDDL(_SPLIT_SCHEMA + (_PACKED_SCHEMA if packed else "")),
        ]
    )

    def split_texts(shard: pa.RecordBatch) -> Columns:
        columns = {
            **{name: shard[name] for name in passthrough_schema.names},
            **_split_by_common_words(shard["text"], *broadcast_cache.value),
        }
        return (
            columns | {"packed_runs": _pack_known_runs(columns["known_runs"])}
            if packed
            else columns
        )

    segments_df = map_shards(working_df, split_texts, schema).withColumn(
        "folded", encode_words(F.col("words"), vocabulary)
    )
    # Outside a lambda, flatten uses code generation and copies primitive integers instead of boxing each one.
    result_cols = {
        "token_ids": F.flatten(
            _interleave_runs_and_words(F.col("known_runs"), F.col("folded"))
        )
    }
    if packed:
        result_cols["packed_ids"] = concat_binary(
            _interleave_runs_and_words(
                F.col("packed_runs"), F.transform("folded", pack_ids)
            )
        )
    return select_with_results(docs, segments_df, result_cols)


def decode_ids(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes, skipping out-of-vocabulary ids. Return null for null input."""
    pieces = (
        vocabulary.pieces.get(token, b"") for token in range(max(vocabulary.pieces) + 1)
    )
    binary_pieces = _constant_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    lookup_table = packed_literal(binary_pieces.cast("array<string>"))
    return concat_binary(
        F.transform(token_ids, lambda token: F.get(lookup_table, token))
    )


def pack_ids(token_ids: Column) -> Column:
    """Pack an array of token ids as little-endian unsigned 32-bit integers, the format that trainers memory-map.

    Null ids are skipped, and a null array returns null.
    """

    def to_uint32_le(token: Column) -> Column:
        swapped_bytes = (
            F.shiftleft(F.shiftright(token, shift).bitwiseAND(255), 24 - shift)
            for shift in (0, 8, 16, 24)
        )
        return F.unhex(F.lpad(F.hex(sum(swapped_bytes)), 8, "0"))

    return concat_binary(F.transform(token_ids.cast("array<long>"), to_uint32_le))
