"""Detect and redact secrets in plain text and in arbitrarily nested encodings."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhash.llm.frames import arrow_batch_udf, valid_utf8_text, values
from starhash.llm.layers import (
    DecodedLayer,
    Span,
    decode_base64_runs,
    decompress_streams,
    make_run_prefilter,
    decode_escapes,
)

# Patterns for credential assignments (matched in lower case), cloud access keys and hex strings.
_ASSIGNMENT_PATTERN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_MIN_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = re.compile(rb"AKIA[A-Z0-9]{14,}")
_HEX_PATTERN = re.compile(rb"[0-9a-f]{16,}")
_MIN_SECRET_LENGTH = 16
_may_contain_hex = make_run_prefilter(rb"[0-9a-f]", _MIN_SECRET_LENGTH)

SECRET_KINDS = ("assign", "access", "hex")
OPAQUE = "opaque"
MASK = "[SECRET]"

# Total decoded output per text is capped at a multiple of its size plus a fixed number of bytes.
DECODE_BUDGET_FACTOR = 32
DECODE_BUDGET_BYTES = 8 << 20
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)


class Finding(NamedTuple):
    """A detected span in code points (end exclusive), with its encodings listed outermost first."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` column with the results of ``find_secrets``, empty for null text.

    Rows are scanned independently without a shuffle, so ids and duplicates do not matter.
    """
    field_types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string())]
    findings_type = pa.list_(pa.struct(zip(Finding._fields, field_types)))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(find_secrets, values(texts)), findings_type)

    return docs.withColumn(
        "secrets",
        arrow_batch_udf(lambda: scan_batch, _FINDINGS_SCHEMA)(valid_utf8_text()),
    )


def redact_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each group of overlapping findings in ``text`` with one ``mask``, preserving nulls."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _mask_secrets(text, mask) for text in values(texts)], pa.string()
        )

    redact_udf = arrow_batch_udf(lambda: redact_batch, "string")
    return docs.withColumn("text", redact_udf(F.make_valid_utf8("text")))


def find_secrets(text: str) -> list[Finding]:
    """Return full pattern matches in a text and its decoded layers, sorted by start, then kind.

    Layers are scanned and decoded breadth-first until decoding yields nothing new. They are
    deduplicated by source span and content hash, so a stream that decompresses to itself is not
    queued again. A layer that would exceed the decode budget is not assumed to be clean: its
    entire span is reported with kind ``opaque``.
    """
    data = text.encode()
    remaining_budget = DECODE_BUDGET_BYTES + DECODE_BUDGET_FACTOR * len(data)
    paths_by_match: dict[tuple[str, int, int], tuple[DecodedLayer, ...]] = {}
    seen = set()
    worklist = deque([(data, ())])
    while worklist:
        content, path = worklist.popleft()
        for kind, span in _matches(content):
            paths_by_match.setdefault((kind, *_to_source_span(span, path)), path)
        streams = decompress_streams(content, remaining_budget) if path else ()
        for layer in itertools.chain(
            decode_escapes(content), decode_base64_runs(content), streams
        ):
            size = len(layer.data)
            if size < _MIN_SECRET_LENGTH and size <= remaining_budget:
                continue
            child_path = (*path, layer)
            span = _to_source_span((0, size), child_path)
            if size > remaining_budget:
                paths_by_match.setdefault((OPAQUE, *span), child_path)
            elif (dedup_key := (span, hashlib.sha256(layer.data).digest())) not in seen:
                seen.add(dedup_key)
                remaining_budget -= size
                worklist.append((layer.data, child_path))

    char_offsets = _byte_to_char_offsets(
        data, {offset for _, *span in paths_by_match for offset in span}
    )
    findings = (
        Finding(
            kind,
            char_offsets[start],
            char_offsets[end],
            tuple(layer.encoding for layer in path),
        )
        for (kind, start, end), path in paths_by_match.items()
    )
    return sorted(
        findings, key=lambda f: (f.start, (*SECRET_KINDS, OPAQUE).index(f.kind), f.end)
    )


def _matches(content: bytes) -> Iterator[tuple[str, Span]]:
    if b":" in content or b"=" in content:
        for match in _ASSIGNMENT_PATTERN.finditer(content.lower()):
            if len(match[2]) >= _MIN_VALUE_LENGTH:
                yield "assign", match.span()
    for match in _ACCESS_KEY_PATTERN.finditer(content):
        yield "access", match.span()
    if _may_contain_hex(content):
        for match in _HEX_PATTERN.finditer(content):
            yield "hex", match.span()


def _to_source_span(span: Span, path: tuple[DecodedLayer, ...]) -> Span:
    for layer in reversed(path):
        span = layer.source(*span)
    return span


def _byte_to_char_offsets(data: bytes, byte_offsets: set[int]) -> dict[int, int]:
    """Map byte offsets, which must lie on character boundaries, to character offsets."""
    char_offsets = {0: 0}
    for start, end in itertools.pairwise(sorted(byte_offsets | {0})):
        char_offsets[end] = char_offsets[start] + len(data[start:end].decode())
    return char_offsets


def _mask_secrets(text: str, mask: str) -> str:
    unmasked_parts, position = [], 0
    for finding in find_secrets(text):
        if finding.start >= position:
            unmasked_parts.append(text[position : finding.start])
        position = max(position, finding.end)
    return mask.join([*unmasked_parts, text[position:]])
