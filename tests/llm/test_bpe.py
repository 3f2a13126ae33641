from __future__ import annotations

import random
import string
import struct
import time

import pytest
import tiktoken
from pyspark.sql import functions as F

from sessionlift.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_ids,
    encode_texts,
    pack_ids,
)
from sessionlift.llm.queries import standard_vocabulary, token_round_trip
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents_df,
    make_long_text,
    physical_plan,
)

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def build_tiktoken_encoder(vocabulary):
    ranks = {piece: token_id for token_id, piece in vocabulary.pieces.items()}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_ids_match_tiktoken_and_decode_to_original_text(spark):
    rng = random.Random(11)
    vocabulary = standard_vocabulary()
    alphabet = [*"aaeeinstl'  \n\t01.!é漢😀́ \u0085\x1c", "'ll", "ing", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=size)) for size in range(150)]
    texts += [
        "a" * 100_001,
        " " * 999 + "x",
        "=-" * 777,
        "".join(rng.choices("ehnrst", k=3000)),
        make_long_text(9000),
    ]
    docs_df = make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]).withColumn(
        "original", F.col("text")
    )
    ids_col = F.col("token_ids")
    derived_cols = {
        "decoded": decode_ids(ids_col, vocabulary),
        "packed": pack_ids(ids_col),
    }
    results = collect_and_check_passthrough(
        encode_texts(docs_df, vocabulary, common_words=1000, packed=True).withColumns(
            derived_cols
        )
    )
    encode = build_tiktoken_encoder(vocabulary)
    assert len(results) == len(texts) + len(EDGE_CASE_ROWS)
    for row in results:
        expected = encode(row["original"] or "")
        assert row["token_ids"] == expected
        assert row["decoded"] == (row["original"] or "").encode()
        assert (
            row["packed"]
            == row["packed_ids"]
            == struct.pack(f"<{len(expected)}I", *expected)
        )


def test_long_words_encode_within_time_limit_using_one_map_in_arrow(spark):
    rng = random.Random(12)
    vocabulary = standard_vocabulary()
    letters = "".join(rng.choices(string.ascii_lowercase, k=100_000))
    compound_word = "".join(
        rng.choices(
            ["inter", "nation", "al", "the", "aaaaaaa" * 30, "漢字", "ization"], k=900
        )
    )
    texts = [
        letters,
        compound_word,
        "-" * 1000,
        *(letters[:size] for size in (127, 128, 129, 224, 225)),
    ]
    encoded_df = encode_texts(make_documents_df(spark, enumerate(texts)), vocabulary)
    start_time = time.monotonic()
    ids_by_doc = {
        row["doc_id"]: row["token_ids"]
        for row in collect_and_check_passthrough(encoded_df)
    }
    assert time.monotonic() - start_time < 60
    assert ids_by_doc == dict(enumerate(map(build_tiktoken_encoder(vocabulary), texts)))
    assert (
        physical_plan(encoded_df).partition("Initial Plan")[0].count("MapInArrow") == 1
    )


def test_last_byte_can_change_all_preceding_tokens(spark):
    # The rightmost pairs merge first, so the parity of the word length determines every merge.
    letters = string.ascii_letters
    word = "".join(
        first + second
        for i, first in enumerate(letters[:3])
        for second in letters[i + 1 :]
    )
    pairs = [
        word[start : start + 2].encode() for start in reversed(range(len(word) - 1))
    ]
    vocabulary = Vocabulary.from_ranks(
        BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    )
    texts = [word, word[:-1]]
    encoded_df = encode_texts(make_documents_df(spark, enumerate(texts)), vocabulary)
    ids_by_doc = {
        row["doc_id"]: row["token_ids"]
        for row in collect_and_check_passthrough(encoded_df)
    }
    assert ids_by_doc == dict(enumerate(map(build_tiktoken_encoder(vocabulary), texts)))
    assert ids_by_doc[0][0] != ids_by_doc[1][0]


def test_vocabulary_is_not_inlined_in_physical_plan(spark):
    vocabulary = standard_vocabulary()
    ids_col = F.col("token_ids")
    derived_cols = {
        "decoded": decode_ids(ids_col, vocabulary),
        "packed": pack_ids(ids_col),
    }
    encoded_df = encode_texts(
        make_documents_df(spark, [(1, "a few words")]), vocabulary
    ).withColumns(derived_cols)
    assert len(physical_plan(encoded_df)) < 200_000


def test_round_trip_adds_no_python_operators_and_encodes_once(spark, tmp_path):
    make_documents_df(spark, [(1, "a few words")]).select(
        "doc_id", "text"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    round_trip_plan = physical_plan(token_round_trip(spark, str(tmp_path)))
    encode_plan = physical_plan(
        encode_texts(make_documents_df(spark, []), Vocabulary.from_ranks(BYTE_RANKS))
    )
    assert (
        round_trip_plan.count("MapInArrow") == encode_plan.count("MapInArrow")
        and "EvalPython" not in round_trip_plan
    )
    assert (
        round_trip_plan.count("array_remove") == encode_plan.count("array_remove") > 0
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_texts(
            make_documents_df(spark, []), Vocabulary.from_ranks(BYTE_RANKS)
        ).collect()
        == []
    )


def test_pack_ids_preserves_null_arrays_and_skips_null_ids(spark):
    df = spark.createDataFrame(
        [([1, None, 70_000],), (None,), ([],), ([2],)], "ids array<int>"
    ).coalesce(1)
    packed = [row[0] for row in df.select(pack_ids(F.col("ids"))).collect()]
    assert packed == [struct.pack("<2I", 1, 70_000), None, b"", struct.pack("<I", 2)]


def test_decode_ids_skips_unknown_ids(spark):
    decoded_col = decode_ids(
        F.lit([104, -1, 999, 105]), Vocabulary.from_ranks(BYTE_RANKS)
    )
    assert spark.range(1).select(decoded_col).first()[0] == b"hi"


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_RANKS | {b"abc": 256}])
def test_from_ranks_rejects_invalid_merge_table(ranks):
    with pytest.raises(ValueError):
        Vocabulary.from_ranks(ranks)
