"""Detect licenses by the Dice coefficient of word bigrams, using only built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlift.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    with_document_key,
    select_with_results,
)
from sessionlift.llm.license_templates import TEMPLATES, LicenseTemplate
from sessionlift.llm.steps import let, stored_steps
from sessionlift.operators.joins import lookup_join, build_key_prefilter
from sessionlift.storage.scratch import materialize, create_small_df

_COPYRIGHT_PATTERN = (
    r"copyright (?:\(c\)|©|\d{4})[^\n.]{0,80}?(?=all rights reserved|[\n.]|$)"
)
# Normalizes the version in "version 2.0", "v. 2" and "GPLv2" to the token "2".
_VERSION_AFFIX_PATTERN = (
    r"v(?<!\wv)(?:ersion\b|\b|(?=[0-9]))|v(?<=gplv)(?=[0-9])|\.0(?<=[0-9]\.0)(?![0-9])"
)
_WORD_PATTERN = r"[0-9]++(?:\.[0-9]++)++|[\p{L}\p{N}]+"
_BIGRAMS_PER_BUCKET = 256
_MATCHES_TYPE = "array<struct<license: string, dice: double, shared_bigrams: long>>"


def _tokens(text: Column, pattern: str = _WORD_PATTERN) -> Column:
    """Tokenize a text, normalizing case and spelling variants and dropping punctuation and copyright statements."""

    def strip_copyright(lowercased: Column) -> Column:
        return F.when(
            lowercased.contains("copyright "),
            F.regexp_replace(lowercased, _COPYRIGHT_PATTERN, ""),
        ).otherwise(lowercased)

    normalized = let(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")), strip_copyright
    )
    return F.regexp_extract_all(
        F.regexp_replace(normalized, _VERSION_AFFIX_PATTERN, " "), F.lit(pattern), 0
    )


def _map_adjacent_pairs(
    items: Column, func: Callable[[Column, Column], Column] = F.xxhash64
) -> Column:
    """Apply ``func`` to each pair of adjacent array elements. By default, this maps words to bigram hashes."""
    return let(
        items,
        lambda array: F.transform(
            F.slice(array, 2, F.size(array)), lambda item, i: func(array[i], item)
        ),
    )


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _extract_passages(tokens: Column) -> Column:
    """Convert word and newline tokens to ``bigrams`` and the ``spans`` of the full text, its paragraphs and lines."""

    def spans_between(breaks: Column, num_words: Column) -> Column:
        bounds = F.array_distinct(
            F.concat(F.array(F.lit(0)), breaks, F.array(num_words))
        )
        return _map_adjacent_pairs(
            bounds, lambda start, end: _make_span(start, end - 1)
        )

    def build_spans(line_breaks: Column) -> Column:
        paragraph_breaks = F.filter(
            line_breaks, lambda offset, i: F.get(line_breaks, i + 1) == offset
        )
        breaks_by_level = F.slice(line_breaks, 1, 0), paragraph_breaks, line_breaks
        return F.array_distinct(
            F.concat(
                *(
                    spans_between(breaks, F.size(tokens) - F.size(line_breaks))
                    for breaks in breaks_by_level
                )
            )
        )

    newline_positions = F.array_compact(
        F.transform(tokens, lambda token, i: F.when(token == "\n", i))
    )
    newline_word_offsets = F.transform(
        newline_positions, lambda position, i: position - i
    )
    return F.struct(
        _map_adjacent_pairs(F.array_remove(tokens, "\n")).alias("bigrams"),
        let(newline_word_offsets, build_spans).alias("spans"),
    )


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[Sequence], min_percent: int
) -> DataFrame:
    """Return one row per template, with a ``signature`` of bigrams such that every match contains at least one.

    If the template has required phrases, the signature is the ``anchor``, the last bigram of the first phrase.
    Otherwise prefix filtering applies: the signature has one more bigram than a match may be missing under the size
    bound. The longest bigrams are used because they are the least likely to occur by chance.
    """

    def hash_with_length(first: Column, second: Column) -> Column:
        return F.struct(
            F.length(first) + F.length(second), F.xxhash64(first, second).alias("hash")
        )

    rows = (
        (template_id, *LicenseTemplate(*template))
        for template_id, template in enumerate(templates)
    )
    templates_df = create_small_df(
        spark, rows, "template int, license string, text string, phrases array<string>"
    )
    templates_df = templates_df.select(
        "template",
        "license",
        _map_adjacent_pairs(_tokens(F.col("text")), hash_with_length).alias("in_order"),
        F.transform(
            "phrases", lambda phrase: _map_adjacent_pairs(_tokens(phrase))
        ).alias("phrases"),
    )
    bigrams = F.sort_array(F.array_distinct("in_order"), asc=False)["hash"]
    anchor = F.try_element_at(F.get("phrases", 0), F.lit(-1))
    max_missing = F.size(bigrams) - F.ceil(
        F.size(bigrams) * min_percent / (200 - min_percent)
    ).cast("int")
    return templates_df.select(
        "template",
        "license",
        bigrams.alias("expected"),
        F.flatten("phrases").alias("required"),
        anchor.alias("anchor"),
        (F.array_position("in_order.hash", anchor) - 1)
        .cast("int")
        .alias("before_anchor"),
        F.size("in_order").alias("length"),
        F.when(anchor.isNull(), F.slice(bigrams, 1, max_missing + 1))
        .otherwise(F.array(anchor))
        .alias("signature"),
    )


def _find_candidate_templates(
    keyed_docs: DataFrame, catalogue_df: DataFrame
) -> DataFrame:
    """Find each document's candidate ``templates`` in a single pass, with no false negatives."""
    signatures_df = catalogue_df.select(
        "template", F.explode("signature").alias("bigram")
    )
    signatures_df = signatures_df.groupBy("bigram").agg(
        F.collect_list("template").alias("templates")
    )
    bigrams_df = keyed_docs.select(
        *DOCUMENT_KEY_COLUMNS,
        F.explode_outer(_map_adjacent_pairs(_tokens(F.col("text")))).alias("bigram"),
    )
    hits_by_document = lookup_join(
        bigrams_df, signatures_df, ["bigram"], "inner"
    ).groupBy(*DOCUMENT_KEY_COLUMNS)
    return hits_by_document.agg(
        F.array_distinct(F.flatten(F.collect_set("templates"))).alias("templates")
    )


def _find_similar_spans(min_percent: int) -> Column:
    """Return the matching spans of a (document, template) row, each with its ``shared`` count and ``dice`` score."""
    bigrams = F.col("passages.bigrams")
    template_size = F.size("expected").cast("long")

    def meets_threshold(overlap: Column, span_size: Column) -> Column:
        return 200 * overlap.cast("long") >= min_percent * (span_size + template_size)

    def window_at_anchor(bigram: Column, position: Column) -> Column:
        start = position - F.col("before_anchor")
        window = _make_span(
            F.greatest(start, F.lit(0)),
            F.least(start + F.col("length"), F.size(bigrams)),
        )
        return F.when(bigram == F.col("anchor"), window)

    def match_span(span: Column) -> Column:
        def score_bigrams(distinct_bigrams: Column) -> Column:
            def build_match(overlap: Column) -> Column:
                dice = (2 * overlap / (F.size(distinct_bigrams) + template_size)).alias(
                    "dice"
                )
                match = F.struct(span.alias("span"), overlap.alias("shared"), dice)
                return F.when(meets_threshold(overlap, F.size(distinct_bigrams)), match)

            is_candidate = meets_threshold(
                F.least(F.size(distinct_bigrams), template_size),
                F.size(distinct_bigrams),
            )
            is_candidate &= F.forall(
                "required", lambda bigram: F.array_contains(distinct_bigrams, bigram)
            )
            return F.when(
                is_candidate,
                let(
                    F.size(F.array_intersect(distinct_bigrams, "expected")), build_match
                ),
            )

        span_bigrams = F.transform(
            F.sequence(span["start"], span["end"] - 1),
            lambda position: bigrams[position],
        )
        return F.when(
            span["start"] < span["end"],
            let(F.array_distinct(span_bigrams), score_bigrams),
        )

    windows = F.array_compact(F.transform(bigrams, window_at_anchor))
    spans = F.when(F.col("anchor").isNull(), F.col("passages.spans")).otherwise(windows)
    return F.array_compact(F.transform(spans, match_span))


def _best_match_per_span(
    keyed_docs: DataFrame, catalogue_df: DataFrame, min_percent: int
) -> DataFrame:
    """Return the best template match for each span that meets the similarity threshold."""
    candidates_df = materialize(_find_candidate_templates(keyed_docs, catalogue_df))
    passages = let(
        _tokens(F.col("text"), rf"{_WORD_PATTERN}|\n"), _extract_passages
    ).alias("passages")
    passages_df = (
        build_key_prefilter(candidates_df, DOCUMENT_KEY_COLUMNS)(keyed_docs)
        .select(*DOCUMENT_KEY_COLUMNS, passages)
        .join(candidates_df, DOCUMENT_KEY_COLUMNS)
    )
    pairs_df = passages_df.select(
        *DOCUMENT_KEY_COLUMNS, "passages", F.explode("templates").alias("template")
    )
    joined_df = lookup_join(pairs_df, catalogue_df.drop("signature"), ["template"])
    matches_df = joined_df.select(
        *DOCUMENT_KEY_COLUMNS, "license", F.inline(_find_similar_spans(min_percent))
    )
    best_match = F.min(F.struct(-F.col("dice"), "license", "shared", "dice")).alias(
        "best"
    )
    fields = ["span.*", "best.license", "best.shared", "best.dice"]
    return (
        matches_df.groupBy(*DOCUMENT_KEY_COLUMNS, "span")
        .agg(best_match)
        .select(*DOCUMENT_KEY_COLUMNS, *fields)
    )


def _drop_nested_matches(matches_df: DataFrame) -> DataFrame:
    """Drop matches whose midpoint lies inside a higher-weight match, using a range join bucketed by text position."""

    def to_bucket(position: Column) -> Column:
        return F.floor(position / _BIGRAMS_PER_BUCKET)

    start = F.col("start")
    end = F.col("end")
    weight = F.col("shared") * F.col("dice")
    midpoint = (start + end) / 2
    covered_buckets = F.explode(F.sequence(to_bucket(start), to_bucket(end)))
    others_df = matches_df.select(
        *DOCUMENT_KEY_COLUMNS,
        covered_buckets.alias("stretch"),
        start,
        end,
        weight.alias("weight"),
    )
    others_df = others_df.toDF(*(f"rival_{name}" for name in others_df.columns))
    same_document = (
        F.col(key) == F.col(f"rival_{key}") for key in DOCUMENT_KEY_COLUMNS
    )
    is_nested = midpoint.between(F.col("rival_start"), F.col("rival_end")) & (
        F.col("rival_weight") > weight
    )
    return matches_df.join(
        others_df,
        [*same_document, to_bucket(midpoint) == F.col("rival_stretch"), is_nested],
        "left_anti",
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Sequence] = TEMPLATES, min_percent: int = 80
) -> DataFrame:
    """Find passages whose distinct word bigrams match a template with a Dice coefficient of at least ``min_percent``.

    Each item in ``templates`` holds the fields of a :class:`~sessionlift.llm.license_templates.LicenseTemplate`, and
    there is no limit on their number or size. A template with required phrases is compared with a window of its own
    length at each occurrence of the first phrase's last bigram. It matches only if all required bigrams are present,
    so it is never confused with a license of another name or version. A template without required phrases is compared
    with the full text, each paragraph and each line. Size bounds prune templates before any overlap is computed. Each
    passage is assigned to its most similar template; weaker and nested matches are discarded.

    Adds ``license_matches``, which lists each detected license with its maximum ``dice`` and ``shared_bigrams``, plus
    the ``license`` and ``dice`` of the first entry. Longer matches sort first, with ties broken by license ID. A null,
    empty or unmatched text gets an empty list, a null ``license`` and a ``dice`` of 0. See :mod:`sessionlift.llm` for
    handling of duplicate rows and other columns.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    keyed_docs = with_document_key(docs)
    with stored_steps(docs.sparkSession) as persist:
        catalogue_df = materialize(
            _build_template_catalogue(docs.sparkSession, templates, min_percent)
        )
        matches_df = _drop_nested_matches(
            materialize(_best_match_per_span(keyed_docs, catalogue_df, min_percent))
        )
        by_license_df = matches_df.groupBy(*DOCUMENT_KEY_COLUMNS, "license").agg(
            F.max("dice").alias("dice"), (-F.max("shared")).alias("shortness")
        )
        ranked_matches = F.sort_array(
            F.collect_list(F.struct("shortness", "license", "dice"))
        )
        license_matches = F.transform(
            ranked_matches,
            lambda match: F.struct(
                match["license"], match["dice"], -match["shortness"]
            ),
        )
        by_document_df = persist(
            by_license_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                license_matches.cast(_MATCHES_TYPE).alias("matches")
            )
        )
    top_match = F.get("matches", 0)
    results = {
        "license": top_match["license"],
        "dice": F.coalesce(top_match["dice"], F.lit(0.0)),
        "license_matches": F.coalesce("matches", F.array().cast(_MATCHES_TYPE)),
    }
    return select_with_results(
        docs, keyed_docs.join(by_document_df, DOCUMENT_KEY_COLUMNS, "left"), results
    )
