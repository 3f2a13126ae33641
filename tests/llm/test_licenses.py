from __future__ import annotations

import random
import re
from itertools import pairwise

import pytest

from sessionlift.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    MIT,
    TEMPLATES,
    LicenseTemplate,
    load_license_text,
)
from sessionlift.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    make_documents_df,
    make_long_text,
    physical_plan,
)


def test_detects_notices_and_full_license_texts(spark):
    # The copyright holders are fictional.
    bsd_text = next(
        text for license_id, text, _ in TEMPLATES if license_id == "BSD-3-Clause"
    )
    expected = {
        f"Copyright (c) 2020 Some Body\n\n{MIT.upper()}": ["MIT"],
        f"{make_long_text(50_000)}\n\n# "
        + bsd_text.replace("\n", "\n# ")
        + "\n\nmore code": ["BSD-3-Clause"],
        "Intro.\nreleased under the MIT licence!\nOutro.": ["MIT"],
        "Licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "Copyright 2021 Nobody Ltd. All rights reserved.\nLicensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            ALL_RIGHTS_RESERVED,
        ],
        "The bird was released under the bridge near MIT, where no license is needed.": [],
    }
    rows = [*enumerate(expected), *enumerate(expected), (None, MIT), *EDGE_CASE_ROWS]
    results = collect_and_check_passthrough(
        scan_licenses(make_documents_df(spark, rows))
    )
    assert len(results) == len(rows)
    for row in results:
        licenses = (expected | {MIT: ["MIT"]}).get(row["text"], [])
        assert [match["license"] for match in row["license_matches"]] == licenses
        assert (row["license"], row["dice"]) == (
            (licenses[0], 1) if licenses else (None, 0)
        )


def test_matches_exact_license_and_version_or_none(spark):
    full_text_ids = [
        "GPL-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-1.1",
        "MPL-2.0",
        "Apache-2.0",
    ]
    expected = {
        load_license_text(name): [name]
        for name in [
            *full_text_ids,
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "Artistic-1.0-Perl",
        ]
    }
    text_by_license = {license_id: text for license_id, text, _ in reversed(TEMPLATES)}
    expected |= {
        " ".join(
            ["Read this.", *load_license_text("GPL-2.0").split()[:-300], "The end."]
        ): ["GPL-2.0"],
        f"{text_by_license['BSD-2-Clause']} {MIT}": ["BSD-2-Clause", "MIT"],
        text_by_license["BSD-4-Clause"]: ["BSD-4-Clause"],
        "Licensed under the GNU General Public License, version 1.": ["GPL-1.0"],
        "Licensed under the GNU General Public License, version 4.": [],
        "Distributed under the GNU Lesser General Public License v2.1": ["LGPL-2.1"],
        "Licensed under the Apache License, Version 1.1": [],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": [
            "CC-BY-SA-3.0"
        ],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 1.0 Generic License.": [],
        "This small library parses dates and times. It is released under the MIT License. Patches are welcome.": [
            "MIT"
        ],
    }
    results = collect_and_check_passthrough(
        scan_licenses(make_documents_df(spark, enumerate(expected)))
    )
    licenses_by_doc = {
        row["doc_id"]: [match["license"] for match in row["license_matches"]]
        for row in results
    }
    assert licenses_by_doc == dict(enumerate(expected.values()))


def normalize_words(text):
    raw_words = re.findall(
        r"[a-z]+|[0-9]+(?:\.[0-9]+)*", text.lower().replace("licence", "license")
    )
    return [
        word.removesuffix(".0") for word in raw_words if word not in ("version", "v")
    ]


def brute_force_match_licenses(text, templates, min_percent):
    bigrams = list(pairwise(normalize_words(text)))
    line_lengths = [len(normalize_words(line)) for line in text.split("\n")]
    line_offsets = [sum(line_lengths[:i]) for i in range(len(line_lengths) + 1)]
    paragraph_offsets = [
        0,
        *(offset for offset, length in zip(line_offsets, line_lengths) if not length),
        line_offsets[-1],
    ]
    passages = {
        (start, end - 1)
        for bounds in (line_offsets, paragraph_offsets, [0, line_offsets[-1]])
        for start, end in pairwise(bounds)
    }
    best_by_span = {}
    for name, template_text, phrases in sorted(templates):
        template_bigrams, required = list(pairwise(normalize_words(template_text))), [
            list(pairwise(normalize_words(phrase))) for phrase in phrases
        ]
        starts = [
            i - template_bigrams.index(bigram)
            for i, bigram in enumerate(bigrams)
            if required and bigram == required[0][-1]
        ]
        windows = [
            (max(start, 0), min(start + len(template_bigrams), len(bigrams)))
            for start in starts
        ]
        for start, end in windows if required else passages:
            span_bigrams = set(bigrams[start : max(end, 0)])
            overlap, total_size = len(span_bigrams & set(template_bigrams)), len(
                span_bigrams
            ) + len(set(template_bigrams))
            if 200 * overlap >= min_percent * total_size and span_bigrams >= set(
                sum(required, [])
            ):
                match = 2 * overlap / total_size, overlap, name
                best_by_span[start, end] = max(
                    best_by_span.get((start, end), (0,)),
                    match,
                    key=lambda candidate: candidate[0],
                )
    matches = {}
    for span, (dice, overlap, name) in best_by_span.items():
        if not any(
            start <= sum(span) / 2 <= end
            and other_dice * other_overlap > dice * overlap
            for (start, end), (other_dice, other_overlap, _) in best_by_span.items()
        ):
            matches[name] = tuple(
                map(max, zip((dice, overlap), matches.get(name, (0, 0))))
            )
    return matches


def test_results_match_brute_force_with_broadcast_disabled(spark, no_broadcast):
    # These licenses are fictional.
    rng = random.Random(11)
    terms = "you may copy this work and give it to any friend who asks for it"
    templates = [
        *(
            LicenseTemplate(
                f"Kind-{version}",
                f"Kind License version {version}: {terms}",
                (f"Kind License {version}",),
            )
            for version in ("2.0", "2.1")
        ),
        LicenseTemplate("Plain", terms),
        LicenseTemplate("Short", "keep out of reach", ("out of",)),
    ]
    titles = [
        "KIND LICENCE v2",
        "Kind license, Version 2.0",
        "kind License v. 2.1",
        "Kind License 3",
        "",
    ]

    def generate_passage():
        base_text = rng.choice(
            [f"{rng.choice(titles)} {terms}", "Keep out -- of reach!", "other words"]
        )
        return " ".join(word for word in base_text.split() if rng.random() < 0.95)

    texts = [
        "".join(generate_passage() + rng.choice([" ", "\n", "\n#\n"]) for _ in range(4))
        for _ in range(80)
    ]
    results = collect_and_check_passthrough(
        scan_licenses(make_documents_df(spark, enumerate(texts)), templates)
    )
    for row in results:
        matches = {
            match["license"]: (match["dice"], match["shared_bigrams"])
            for match in row["license_matches"]
        }
        assert matches == brute_force_match_licenses(row["text"], templates, 80)
    assert {row["license"] for row in results} >= {
        template.license for template in templates
    }


def test_size_bounds_do_not_prune_matching_templates(spark):
    rng = random.Random(10)
    base_words = [f"w{i}" for i in range(24)]
    templates = [
        (f"L{size:02}", " ".join(base_words[:size])) for size in (4, 9, 10, 16, 24)
    ]
    texts = [
        " ".join(w for w in base_words[: rng.randint(0, 24)] if rng.random() < 0.9)
        for _ in range(150)
    ]
    for row in collect_and_check_passthrough(
        scan_licenses(
            make_documents_df(spark, enumerate(texts)), templates, min_percent=70
        )
    ):
        doc_bigrams = set(pairwise(row["text"].split()))
        scores = {None: 0}
        for name, template in templates:
            template_bigrams = set(pairwise(template.split()))
            if 200 * len(doc_bigrams & template_bigrams) >= 70 * (
                len(doc_bigrams) + len(template_bigrams)
            ):
                scores[name] = (
                    2
                    * len(doc_bigrams & template_bigrams)
                    / (len(doc_bigrams) + len(template_bigrams))
                )
        assert (row["license"], row["dice"]) == (
            max(scores, key=scores.get),
            pytest.approx(max(scores.values())),
        )


def test_match_does_not_require_longest_template_bigrams(spark):
    templates = [("L", "longestword longword c d e f g")]
    rows = [(1, "c d e f g"), (2, "d e f g")]
    dice_by_doc = {
        row["doc_id"]: row["dice"]
        for row in collect_and_check_passthrough(
            scan_licenses(make_documents_df(spark, rows), templates)
        )
    }
    assert dice_by_doc == {1: pytest.approx(0.8), 2: 0}


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    plan = physical_plan(scan_licenses(make_documents_df(spark, EDGE_CASE_ROWS)))
    assert "Python" not in plan and "Arrow" not in plan
