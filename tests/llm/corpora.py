"""Small synthetic test corpora and helpers for comparing results on them."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlift.storage.scratch import create_small_df

Document = tuple[int | None, str | None]

_PASSAGE = "\n".join(
    " ".join(f"p{line}w{word}" for word in range(9)) for line in range(4)
)

# Null ids and texts, blank texts, duplicate rows, one id with two texts, repetitive text and special characters.
EDGE_CASE_ROWS: list[Document] = [
    (1000, None),
    (1001, ""),
    (1002, " \n\t\r\n "),
    (None, None),
    (None, f"{_PASSAGE}\nwithout an id"),
    (1003, _PASSAGE),
    (1003, _PASSAGE),
    (1004, f"{_PASSAGE}\nfirst ending"),
    (1004, "another text under the same id"),
    (-5, "again\n" * 45),
    (1005, "Ünï code ÉCOLE İ 漢字 かな 😀\x00\x1c x\x0by\x0cz\r\n#*$ <b>"),
]

# Column names that operators use internally, and names that require quoting.
CONFLICTING_COLUMNS = [
    "place",
    "variant",
    "owner",
    "result",
    "runs",
    "row",
    "found",
    "digest",
    "other_0",
    "a.b",
    "c`d",
]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a three-partition documents DataFrame, with each of ``CONFLICTING_COLUMNS`` set to its own name."""
    docs_df = create_small_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_and_check_passthrough(result_df: DataFrame) -> list[dict]:
    """Collect the result rows and assert that ``CONFLICTING_COLUMNS`` passed through unchanged."""
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def in_corpus_order(docs_df: DataFrame) -> list[Document]:
    """Collect the distinct documents, ordered by ``doc_id`` (nulls last) and then by text hash."""
    sorted_df = (
        docs_df.select("doc_id", "text")
        .distinct()
        .orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    )
    return [tuple(row) for row in sorted_df.collect()]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def as_spans(positions: set[int]) -> list[dict[str, int]]:
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [{"start": run[0][1], "end": run[-1][1] + 1} for run in runs]


def make_near_duplicates(
    seed: int, count: int, num_sources: int = 8, max_words: int = 120
) -> list[Document]:
    """Generate near-duplicates by randomly trimming and editing a few source texts, with ids in random order."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(150)] + ["the"] * 60 + ["The", "of", "of"] * 10
    sources = [
        rng.choices(vocabulary, k=rng.randint(1, max_words)) for _ in range(num_sources)
    ]
    rows = []
    for doc_id in rng.sample(range(count), count):
        tokens = list(rng.choice(sources))[rng.choice([0, 0, 1, 3, 9]) :]
        for _ in range(rng.choice([0, 1, 1, 2, 3, 6]) if tokens else 0):
            tokens[rng.randrange(len(tokens))] = rng.choice(vocabulary)
        rows.append(
            (
                doc_id,
                "".join(token + ("\n" if token == "the" else " ") for token in tokens),
            )
        )
    return rows


def make_long_text(count: int, separator: str = " ") -> str:
    return separator.join(f"long{i}" for i in range(count))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
