"""Generate a small data directory of edge-case rows. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from sessionlift.schema import EXPORT_HEADER
from tests.support import add_row_numbers, session, write_inputs

NEW_YEAR_EPOCH = 1_672_531_200
TEXTS = [
    *[
        "Chrome",
        "chrome ",
        "Opera Mini",
        "finance.yahoo.com",
        "blogspot.com",
        "Google Ad",
        "placememnt",
        "İ",
    ],
    *[
        "(not set)",
        "(Not Set)",
        "x (not set)",
        "(none)",
        "",
        " ",
        "nan",
        "null",
        "True",
        "a_b",
        "a",
        "b",
        "1=a",
    ],
    *[
        'say "hi", \\',
        "line\nbreak",
        "cr\rlf\r\n",
        "é",
        "é",
        "～",
        "😀",
        "#",
        None,
        None,
    ],
]
NUMBERS = [
    "1",
    "2",
    "007",
    3,
    40,
    "0",
    "",
    "-1",
    "1.5",
    " 2",
    "5\n",
    "٣",
    "9" * 16,
    "(not set)",
    None,
]
MALFORMED_CELLS = [
    None,
    "",
    "[]",
    "{}",
    "null",
    '{"hits": "1"',
    '{"hits": "1"} x',
    '[{"hits": "1"}]',
    "{'hits': 1}",
]
PREDICTIONS = [
    0.0,
    2.5,
    1e7,
    3e8,
    -0.5,
    -1.0,
    -2.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]


def to_csv_line(row: dict) -> bytes:
    """Serialize a raw session as one line of a CSV export."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        row.get(name) for name in EXPORT_HEADER.values()
    )
    return buffer.getvalue().encode()


def _make_sessions(rng: random.Random, count: int, first_day: int) -> list[dict]:
    rows = []
    for _ in range(count):
        day = first_day + rng.randrange(12)
        start_time = (
            NEW_YEAR_EPOCH
            + (day - 2) * 86_400
            + rng.choice([0, 1, 5_400, 5_400, 86_399])
        )
        visitor_id = rng.choice(
            ["kiosk"] * 5 + ["7", "007", "", "a,b", "😀", "～", str(rng.randrange(50))]
        )
        text_fields = [
            "browser",
            "city",
            "country",
            "source",
            "ad_content",
            "keyword",
            "medium",
            "channel_grouping",
        ]
        row = session(
            visitor_id,
            start_time,
            visit_date=rng.choice([f"202301{day:02d}"] * 12 + ["", "a/b=c", "(none)"]),
            visit_id=rng.choice([start_time, start_time, start_time - 1, None]),
            visit_number=rng.choice([None, 0, 1, 2, 9]),
            session_id=rng.choice([None, "", f"{visitor_id}_{start_time}"]),
            hit_log=rng.choice([*TEXTS, '"', '""', "\\", "x" * 70_000]),
            is_mobile=rng.choice([True, False, "true", "True", 1, None]),
            is_true_direct=rng.choice([True, None]),
            latitude=rng.choice(["1.5", "1.50", "15e-1", 1.5]),
            visits=rng.choice([1, "1"]),
            adwords_click_info=rng.choice(
                [{}, {"a": {"b": {"c": None}}, "A": [{}], "a.b": {"c": 1}}, None]
            ),
            transaction_revenue=rng.choice(
                [None] * 8 + ["0", "1000000", 25_000_000, "9" * 12, "x"]
            ),
            **{name: rng.choice(NUMBERS) for name in ("hits", "pageviews", "bounces")},
            **{name: rng.choice(TEXTS) for name in text_fields},
        )
        if rng.random() < 0.15:
            row[rng.choice(["device", "geo_network", "totals", "traffic_source"])] = (
                rng.choice(MALFORMED_CELLS)
            )
        rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def _make_lines(rng: random.Random) -> list[dict]:
    header = ",".join(EXPORT_HEADER).encode()
    session_lines = [
        to_csv_line(row | {"channel_grouping": " #x "})
        for row in _make_sessions(rng, 40, 1)
    ]
    base_line = to_csv_line(session("1", NEW_YEAR_EPOCH, channel_grouping="Direct"))
    malformed_lines = [
        b"",
        header,
        base_line[:-30],
        base_line + b",",
        base_line + b" ",
        b'"' + base_line,
        b'x"' + base_line,
        b"," * 10,
    ]
    invalid_utf8_lines = [
        prefix + base_line for prefix in (b"\xff", b"\xc0\xaf", b"\xed\xa0\x80")
    ] + [base_line + b"\xe2\x82"]
    lines_by_file = {
        "good.csv": session_lines,
        "bad.csv": malformed_lines + invalid_utf8_lines,
        "empty.csv": [],
    }
    rows = [
        {"file_name": file_name, "line_no": line_no, "raw_line": line}
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate([header, *lines], 1)
    ]
    return add_row_numbers(rows, "line_id")


def _make_curves() -> list[dict]:
    plateau_curve = [2.0, 1.0] + [1.5] * 199
    curves_by_trial = {
        1: [[3.0, 2.0, 2.0, 2.5], [3.0, 2.5, 2.5]],
        2: [[*plateau_curve, 0.5], [*plateau_curve, 1.5, 0.25]],
        3: [[], [1.0]],
        4: [[2.25, math.nan, 1.0], [2.25, 1.0, None, 0.5]],
        5: [[math.inf, math.inf]],
        99: [[0.125]],
    }
    return [
        {"trial_id": trial_id, "fold": fold, "valid_rmse": curve}
        for trial_id, curves in curves_by_trial.items()
        for fold, curve in enumerate(curves, 1)
    ]


def write_edge_case_inputs(data_dir: Path) -> Path:
    """Write all input tables. The data is skewed: one visitor accounts for over a third of the sessions."""
    rng = random.Random(5)
    train_rows = [
        row | {"row_id": 3 * n - 7} for n, row in enumerate(_make_sessions(rng, 220, 1))
    ]
    test_rows = add_row_numbers(_make_sessions(rng, 80, 9))
    rng.shuffle(train_rows)
    base_time = datetime(2023, 9, 24, 1, 30)
    deliveries = [
        row | {"received_at": base_time + timedelta(hours=rng.randrange(3))}
        for row in _make_sessions(rng, 90, 8)
    ]
    feed_rows = add_row_numbers(deliveries, "delivery_id")

    def make_visitor_predictions(
        rows: list[dict], prediction_col: str, values: list
    ) -> list[dict]:
        visitors = sorted({row["full_visitor_id"] for row in rows} | {"stranger"})
        pairs = [
            (visitor, model)
            for visitor in visitors
            for model in ("a", "b", "A")
            if rng.random() < 0.9
        ]
        return [
            {
                "full_visitor_id": v,
                "model_name": model,
                prediction_col: rng.choice(values),
            }
            for v, model in pairs
        ]

    scores = make_visitor_predictions(
        test_rows,
        "predicted_log_revenue",
        [0.0, 2.0, 17.5, 9.0, -0.25, math.nan, math.inf, None],
    )
    hyperparams = [
        {"leaves": 16.9, "row_share": 1.2, "l1": -0.1, "split_gain": -0.5},
        {"leaves": math.nan, "l2": math.inf},
    ]
    return write_inputs(
        data_dir,
        sessions_train=train_rows,
        sessions_test=test_rows,
        session_feed=feed_rows + feed_rows[::9],
        session_lines=_make_lines(rng),
        visitor_template=[
            {"full_visitor_id": visitor}
            for visitor in ["kiosk", "7", "007", "a,b", "😀", "absent", ""]
        ],
        session_oof=[
            {"row_id": n, "fold": n % 4, "prediction": rng.choice(PREDICTIONS)}
            for n in range(600)
        ],
        session_scores=[
            {"row_id": n, "prediction": rng.choice(PREDICTIONS)} for n in range(10, 200)
        ],
        visitor_oof=make_visitor_predictions(
            train_rows, "oof_pred", PREDICTIONS + [1.0, 5e6] * 6
        ),
        visitor_scores=scores + scores[::4],
        fold_gains=[
            {
                "model_name": model,
                "model_level": "session",
                "fold": fold,
                "feature": f"f{n}",
            }
            | {"gain": rng.randrange(3) / 4}
            for model in ("a", "", "x/y")
            for n in range(45)
            for fold in range(1, rng.randrange(2, 5))
        ],
        tuning_trials=[
            {"trial_id": n, "search_name": ["", "s", "S"][n % 3], **hyperparams[n % 2]}
            for n in range(1, 8)
        ],
        trial_curves=_make_curves(),
    )
