"""Decoders that remove one layer of encoding and map decoded bytes back to their source offsets."""

from __future__ import annotations

import binascii
import bisect
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

_ESCAPE = re.compile(
    rb"%[0-9A-Fa-f]{2}|%u[0-9A-Fa-f]{4}"
    rb"|\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|u\{[0-9A-Fa-f]{1,6}\}|[\\/\"'nrt])"
    rb"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[a-z]{2,8});"
    # In UTF-8: no-break space, soft hyphen, zero-width marks, full-width and mathematical letters.
    rb"|\xc2[\xa0\xad]|\xe2(?:\x80[\x8b-\x8f]|\x81\xa0)|\xef(?:\xbb\xbf|[\xbc\xbd][\x80-\xbf])"
    rb"|\xf0\x9d[\x90-\x9f][\x80-\xbf]"
)
_CONTROL_ESCAPES = {b"\\n": b"\n", b"\\r": b"\r", b"\\t": b"\t"}

# The shortest secret (16 bytes) encodes to 22 characters. Both the standard and URL-safe alphabets
# are matched, and lines may be wrapped.
_BASE64_CHAR = rb"[A-Za-z0-9+/_-]"
_BASE64 = re.compile(
    rb"(?<!%b)%b{22,}(?:\r?\n%b+)*" % (_BASE64_CHAR, _BASE64_CHAR, _BASE64_CHAR)
)
_LINE_BREAK = re.compile(rb"\r?\n")
_STANDARD_ALPHABET = bytes.maketrans(b"-_", b"+/")

# Magic bytes of each compression format.
_COMPRESSION_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_XZ_MEMORY_BYTES = 128 << 20
_INPUT_STEP_BYTES = 256


class DecodedLayer(NamedTuple):
    """Decoded bytes, with a function that maps a decoded span to its span in the encoded input."""

    encoding: str
    data: bytes
    source: Callable[[int, int], Span]


def make_run_prefilter(char_class: bytes, min_length: int) -> Callable[[bytes], bool]:
    """Build a check for ``min_length`` consecutive ``char_class`` bytes, far cheaper than regex."""
    lookup_table = bytes(
        bool(re.match(char_class, bytes([value]))) for value in range(256)
    )
    return lambda data: b"\1" * min_length in data.translate(lookup_table)


_may_contain_base64 = make_run_prefilter(_BASE64_CHAR, 22)


def decode_escapes(data: bytes) -> Iterator[DecodedLayer]:
    """Decode each line that contains URL, string or HTML escapes or Unicode look-alikes."""
    position = 0
    while match := _ESCAPE.search(data, position):
        line_start = data.rfind(b"\n", 0, match.start()) + 1
        position = data.find(b"\n", match.end()) + 1 or len(data)
        yield DecodedLayer(
            "escapes",
            *_substitute_with_offsets(
                data, (line_start, position), _ESCAPE, _decode_escape
            ),
        )


def decode_base64_runs(data: bytes) -> Iterator[DecodedLayer]:
    """Decode each base64 run at all four alignments, since unrelated characters may prefix it."""
    for run in _BASE64.finditer(data) if _may_contain_base64(data) else ():
        encoded, to_source_span = _substitute_with_offsets(
            data, run.span(), _LINE_BREAK, lambda _: b""
        )
        for offset in range(4):
            yield _base64_layer(
                encoded.translate(_STANDARD_ALPHABET), offset, to_source_span
            )


def decompress_streams(data: bytes, max_bytes: int) -> Iterator[DecodedLayer]:
    """Decompress each stream, stopping at corrupt data or once the output exceeds ``max_bytes``."""
    for magic in _COMPRESSION_MAGIC.finditer(data):
        content, consumed = _decompress_stream(
            magic.lastgroup, memoryview(data)[magic.start() :], max_bytes
        )
        stream_span = (magic.start(), magic.start() + consumed)
        yield DecodedLayer(
            magic.lastgroup,
            content,
            lambda start, end, stream_span=stream_span: stream_span,
        )


def _substitute_with_offsets(
    data: bytes, span: Span, pattern: re.Pattern, replacement: Callable[[bytes], bytes]
) -> tuple[bytes, Callable[[int, int], Span]]:
    position, stop = span
    result = bytearray()
    result_starts = [0]
    substitutions = [(0, position, position)]
    for match in pattern.finditer(data, position, stop):
        result += data[position : match.start()]
        result_starts.append(len(result))
        result += replacement(match[0])
        substitutions.append((len(result), *match.span()))
        position = match.end()
    result += data[position:stop]

    def source_span_at(index: int) -> Span:
        result_end, start, end = substitutions[
            bisect.bisect_right(result_starts, index) - 1
        ]
        offset = index - result_end
        return (start, end) if offset < 0 else (end + offset, end + offset + 1)

    return bytes(result), lambda start, end: (
        source_span_at(start)[0],
        source_span_at(end - 1)[1],
    )


def _decode_escape(escape: bytes) -> bytes:
    if not escape.isascii():
        character = escape.decode()
        is_invisible = unicodedata.category(character) == "Cf"
        return (
            b"" if is_invisible else unicodedata.normalize("NFKC", character).encode()
        )
    if escape.startswith(b"&"):
        return html.unescape(escape.decode()).encode()
    if len(escape) == 2:
        return _CONTROL_ESCAPES.get(escape, escape[1:])
    code_point = int(escape.strip(b"%\\xuU{}"), 16)
    if len(escape) <= 4:
        return bytes([code_point])
    return (
        chr(code_point).encode(errors="replace") if code_point <= 0x10FFFF else escape
    )


def _base64_layer(
    encoded: bytes, offset: int, to_source_span: Callable[[int, int], Span]
) -> DecodedLayer:
    encoded = encoded[offset:]
    decodable = encoded[:-1] if len(encoded) % 4 == 1 else encoded

    def to_encoded_span(start: int, end: int) -> Span:
        return to_source_span(offset + start * 4 // 3, offset + (end * 4 + 2) // 3)

    return DecodedLayer(
        "base64", binascii.a2b_base64(decodable + b"=="), to_encoded_span
    )


def _decompress_stream(
    codec: str, stream: memoryview, max_bytes: int
) -> tuple[bytes, int]:
    """Return the decompressed content of a stream and the number of input bytes it occupies."""
    if codec == "zstd":
        decompressor = zstandard.ZstdDecompressor().decompressobj()
    elif codec == "xz":
        decompressor = lzma.LZMADecompressor(memlimit=_XZ_MEMORY_BYTES)
    elif codec == "bzip2":
        decompressor = bz2.BZ2Decompressor()
    else:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    # Zstandard accepts no output limit, but one input chunk cannot expand to more than 8 MB.
    max_length_args = () if codec == "zstd" else (max_bytes + 1,)
    content, consumed = bytearray(), 0
    while consumed < len(stream) and len(content) <= max_bytes and not decompressor.eof:
        chunk = stream[consumed : consumed + _INPUT_STEP_BYTES]
        consumed += len(chunk)
        try:
            content += decompressor.decompress(chunk, *max_length_args)
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            return bytes(content), consumed
    return bytes(content), (
        consumed - len(decompressor.unused_data) if decompressor.eof else len(stream)
    )
