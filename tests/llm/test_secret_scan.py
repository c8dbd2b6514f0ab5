"""Tests for detecting plaintext and encoded secrets. All credentials are fake."""

import base64
import bz2
import gzip
import hashlib
import itertools
import lzma
import re
import zlib

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from starhash.llm import queries
from starhash.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.corpus import documents, load_sample_texts
from tests.support import data_dir, collect_sorted_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUPFORTHETEST"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ENCODERS = {
    "url": lambda data: b"".join(b"%%%02X" % value for value in data),
    "unicode": lambda data: b"".join(b"\\u%04X" % value for value in data),
    "entities": lambda data: b"".join(b"&#%d;" % value for value in data),
    "base64": base64.b64encode,
    "url-safe base64": lambda data: base64.urlsafe_b64encode(b"\xff\xfe " + data),
    "wrapped base64": lambda data: base64.encodebytes(b" " * 50 + data).strip(),
    "gzip": lambda data: base64.b64encode(gzip.compress(data)),
    "zlib": lambda data: base64.b64encode(zlib.compress(data)),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data)),
    "zstd": lambda data: base64.b64encode(zstandard.compress(data)),
}


def find_plaintext_secrets(text: str) -> list[tuple]:
    assignments = [
        m for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A) if len(m[2]) >= 12
    ]
    access_keys = [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    hex_tokens = [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    matches_by_kind = {"assign": assignments, "access": access_keys, "hex": hex_tokens}
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def test_secret_findings_match_reference_regexes(spark):
    texts = load_sample_texts("sf0.01")
    rows = queries.secret_findings(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = [
            "%s:%d:%d" % span for span in find_plaintext_secrets(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


TEXT_FRAGMENTS = [
    "Token",
    "secret",
    "ſecret",
    "api_key",
    "=",
    " : ",
    '"',
    "abcdef012",
    "AKIA",
    "XYZ1234",
]


@given(
    st.lists(
        st.sampled_from(
            [*TEXT_FRAGMENTS, "é😀", "\n", "%41", "%C3", "\\u200b", "\u200b", "Ａ"]
        )
    )
)
def test_plaintext_findings_match_reference_regexes(fragments):
    text = "".join(fragments * 3)
    assert [
        finding[:3] for finding in find_secrets(text) if not finding.encodings
    ] == find_plaintext_secrets(text)


@pytest.mark.parametrize("outer", ENCODERS)
def test_decodes_three_nested_encodings_and_maps_offsets_to_source(outer):
    for middle, inner in itertools.product(ENCODERS.values(), repeat=2):
        encoded = ENCODERS[outer](middle(inner(FAKE_ACCESS_KEY.encode()))).decode()
        findings = [
            finding
            for finding in find_secrets(f"é😀 ({encoded}) end")
            if finding.kind == "access"
        ]
        assert findings and all(
            4 <= finding.start < finding.end <= 4 + len(encoded) for finding in findings
        )


def test_spans_cover_only_the_encoded_secret():
    fullwidth_key = "".join(chr(ord(letter) + 0xFEE0) for letter in FAKE_ACCESS_KEY)
    blob = base64.b64encode(f"{'.' * 30}{FAKE_ACCESS_KEY}{'.' * 31}".encode()).decode()
    for text, expected in [
        ("é %20 password%3Dmade-up-value! %20", "password%3Dmade-up-value"),
        (f"é {fullwidth_key} x", fullwidth_key),
        (f"é AK\u200b{FAKE_ACCESS_KEY[2:]} x", f"AK\u200b{FAKE_ACCESS_KEY[2:]}"),
        (f"é data/{blob} x", blob[40:67]),
    ]:
        (finding,) = find_secrets(text)
        assert text[finding.start : finding.end] == expected


def test_decoding_stops_at_fixpoint_or_decompression_bomb():
    assert find_secrets("an entity that decodes to itself: &unknown; \\U99999999") == []
    assert (
        find_secrets("%" + "25" * 300 + "41" + FAKE_ACCESS_KEY[1:])[0].encodings
        == ("escapes",) * 301
    )
    gzip_bomb = base64.b64encode(
        gzip.compress(gzip.compress(bytes(60_000_000)))
    ).decode()
    assert [finding.kind for finding in find_secrets(gzip_bomb)] == ["opaque"]


def test_handles_nulls_duplicates_long_texts_and_empty_input(spark):
    padding = "word " * 400_000
    mixed_secrets = f"token = {'0123abcd' * 3} and {base64.b64encode(FAKE_ACCESS_KEY.encode()).decode()}"
    docs_df = documents(
        spark,
        [
            (None, None),
            (1, ""),
            (2, mixed_secrets),
            (2, mixed_secrets),
            (3, padding + FAKE_ACCESS_KEY),
        ],
    )
    redacted = "[SECRET] and [SECRET]="
    expected = [
        (None, None),
        (1, ""),
        (2, redacted),
        (2, redacted),
        (3, padding + "[SECRET]"),
    ]
    assert collect_sorted_rows(redact_secrets(docs_df), "doc_id", "text") == expected
    assert redact_secrets(docs_df).columns == docs_df.columns
    assert sorted(len(row.secrets) for row in scan_secrets(docs_df).collect()) == [
        0,
        0,
        1,
        3,
        3,
    ]
    assert scan_secrets(documents(spark, [])).collect() == []
