"""A small synthetic dataset of edge cases. Many rows are deliberately malformed."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from starhash.vocabulary import RAW_FIELDS
from tests.support import failure, record

START = datetime(2026, 7, 1)

INVALID_TIMESTAMPS = [
    *[None, "", "2026-02-30 10:00:00", "2026-07-01 24:00:00", "2026-07-01 10:00:60"],
    *[
        "2026-7-1 10:00:00",
        "2026-07-01T10:00:00",
        " 2026-07-01 10:00:00",
        "2026-07-01 10:00:00 ",
    ],
    *[
        "2026-07-01 10:00:00.0",
        "0000-01-01 00:00:00",
        "２０２６-07-01 10:00:00",
        "2026-07-01",
    ],
]
PRICES = [
    *[
        "1.005",
        "0.125",
        "2.675",
        "0.015",
        "1e0",
        "+.5",
        "3.",
        " 2.50\t",
        "2.5",
        "-1.115",
        "0",
    ],
    *["", None, "NaN", "Infinity", "1e999", "1f", "0x10", "1,5", "--"],
]
RESULT_CODES = [
    *["12", "12.0", " 0012", "1.2e1", "13", "77", "88", "-1"],
    *["1.5", "2147483648", "ERR", "", None],
]
FAILURE_MESSAGES = [
    *["refused", "Success", "success ", " "],
    *[
        "Délai",
        "De\N{COMBINING ACUTE ACCENT}lai",
        "\N{HALFWIDTH WHITE CIRCLE}",
        "\N{FIRE}",
    ],
]

# Maps offer code to (transaction count, first day, last day, success rate).
OFFERS = {
    "0450": (1500, 0, 34, 0.9),
    "450": (1200, 0, 34, 0.6),
    "NA": (1200, 2, 30, 0.3),
    "late launch": (1100, 25, 34, 0.8),
    "just short": (1100, 0, 8, 0.8),
    "ten days with incident": (1100, 2, 11, 0.8),
    "incident only": (120, 7, 8, 0.5),
    "one day": (3, 12, 12, 1.0),
    'Ünï "quoted" ': (40, 0, 34, 0.0),
    "": (200, 0, 34, 0.5),
}


def tables() -> dict[str, list]:
    records = _generate_records(random.Random(7))
    return {
        "cdr_records": records,
        "cdr_lines": _generate_raw_lines(random.Random(8), records[::20]),
        "offer_catalog": [
            ("0450", "Twin"),
            ("450", "Twin"),
            ("NA", None),
            ("", "Never shown"),
        ],
        "error_codes": [
            ("12", "No credit"),
            ("13", "No credit"),
            ("077", "Padded"),
            ("88", None),
        ],
        "cause_classes": [
            ("No credit", "metier_stable", None),
            ("Délai", "technique_ponctuelle", "Slow relay."),
            ("refused", None, "Unclear."),
            ("\N{FIRE}", "something else", "Odd."),
            ("never seen", "a_verifier", ""),
        ],
        "incident_log": [
            (1, "outer", _at(7, 12), _at(9, 11.5)),
            (2, "nested", _at(7, 13.1), _at(7, 16.3)),
            (3, "nested", _at(7, 13.1), _at(7, 16.3)),
            (4, "overlap", _at(9, 6), _at(10, 0)),
            (5, "touching", _at(10, 0), _at(10, 2)),
            (6, "backwards", _at(12, 18), _at(12, 15)),
            (7, "instant", _at(20, 10), _at(20, 10)),
            (8, "before all", _at(-400, 0), _at(-30, 0)),
        ],
        "alert_store": [
            _make_alert(_at(26, slot_index / 2), "ca", status)
            for slot_index, status in zip(range(48), ["resolved", None, "active"] * 16)
        ]
        + [
            _make_alert(_at(20, 9.75), None, "seen"),
            _make_alert(_at(20, 9.5), "ca", None),
        ]
        + [
            _make_alert(_at(20, 10), "ca", None),
            _make_alert(_at(20, 10), "taux_echec", None),
        ],
    }


def _at(day: int, hours: float) -> datetime:
    return START + timedelta(days=day, hours=hours)


def _make_alert(slot: datetime, alert_type: str | None, status: str | None) -> dict:
    return {
        "alert_id": f"{slot.isoformat()}_test_aveugle_{alert_type}",
        "slot": slot,
        "period_type": "test_aveugle",
        "alert_type": alert_type,
        "dominant_cause": "No credit" if status else None,
        "alert_status": status,
    }


def _generate_records(rng: random.Random) -> list[dict]:
    def random_timestamp(first_day: int, last_day: int) -> datetime:
        return START + timedelta(
            seconds=rng.randrange(first_day * 86400, (last_day + 1) * 86400)
        )

    def random_subscriber() -> str | None:
        return rng.choice(
            [None, "", "gateway", "gateway", *[f"555{rng.randrange(900)}"] * 6]
        )

    rows = [
        record(
            random_timestamp(first_day, last_day),
            offer=offer,
            subscriber=random_subscriber(),
            service_class=rng.choice(["7", "7", "007", "", None]),
            price=rng.choice(PRICES),
            result_code=rng.choice(RESULT_CODES),
            msg=(
                "success"
                if rng.random() < success_rate
                else rng.choice(FAILURE_MESSAGES)
            ),
        )
        for offer, (count, first_day, last_day, success_rate) in OFFERS.items()
        for _ in range(count)
    ]
    rows += [
        record(random_timestamp(0, 34), offer="refunds", price="-0.35")
        for _ in range(1200)
    ]
    rows += [
        record(random_timestamp(0, 34), offer="free", price="0") for _ in range(1200)
    ]
    rows += [
        record(
            random_timestamp(0, 35),
            offer=None,
            msg=rng.choice(["Suivi conso", "", None]),
        )
        for _ in range(400)
    ]
    rows += [failure(timestamp) for timestamp in INVALID_TIMESTAMPS * 2]
    rows += [
        failure(_at(20, 10), subscriber="stuck", params="x" * n) for n in (0, 1, 8000)
    ]
    rows += [failure(_at(10, 0)), record(_at(9, 11.5))]
    rows += [{**row, "price": "2.500"} for row in rng.sample(rows, 100)]
    rows += [{**row, "params": row["params"] or None} for row in rng.sample(rows, 300)]
    rows += [failure(_at(3, 3), subscriber="flood")] * 4000
    return [
        {**row, "source_file": f"cdr_202607{rng.randrange(20, 32)}.cdr"} for row in rows
    ]


def _generate_raw_lines(rng: random.Random, records: list[dict]) -> list[tuple]:
    base_lines = [";".join(row[name] or "" for name in RAW_FIELDS) for row in records]
    suffixes = [
        "\r",
        "\r\r",
        ";",
        ";;x",
        '"a;b"',
        '"open',
        'stray"',
        '"a""b"',
        '"a"b',
        '""',
        "a\rb",
    ]
    lines = [
        *base_lines,
        *[line + rng.choice(suffixes) for line in base_lines[:200]],
        *[line[: rng.randrange(len(line))] for line in base_lines[:50]],
        *[
            ";".join(f'"{field}"' for field in line.split(";"))
            for line in base_lines[:20]
        ],
        *[
            "",
            "   ",
            " \r",
            "\t",
            ";",
            '"',
            ";".join(RAW_FIELDS),
            base_lines[0] + '"\\";\\"',
        ],
    ]
    return [(f"file{i % 3}.cdr", i // 3 + 1, line) for i, line in enumerate(lines)]
