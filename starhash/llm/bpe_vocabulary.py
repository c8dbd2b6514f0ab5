"""Load a byte-level BPE vocabulary from a ``tokenizer.json`` and compute its lookahead bound."""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from tokenizers import Regex, normalizers

# Merges apply only within the pieces this regex matches. L, N and S are letters, numbers and whitespace.
_PRETOKENIZE_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_BASIC_PLANE_END = 0x10000
_LETTER_PLANES_END = 0x40000
_BEYOND_BASIC_PLANE = re.compile("[\U00010000-\U0010ffff]")

# Vocabulary files store these bytes as their own code points and remap the rest starting at U+0100.
_VISIBLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))


@dataclass(frozen=True, repr=False)
class Vocabulary:
    """The lookup tables and patterns a task needs to encode and decode. See ``load_vocabulary``."""

    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    results: list[int]
    specials: dict[str, int]
    token_bytes: list[bytes]
    longest_token: int
    lookahead: int
    special: re.Pattern
    special_starts: frozenset[str]
    basic_piece: re.Pattern
    any_piece: re.Pattern

    def split(self, text: str) -> list[str]:
        """Pre-tokenize ordinary text into pieces, using the much faster BMP-only regex if possible."""
        pattern = (
            self.any_piece if _BEYOND_BASIC_PLANE.search(text) else self.basic_piece
        )
        return pattern.findall(text)

    def start_of_possible_special(self, text: str) -> int:
        """Return the offset of a trailing special-token prefix, or ``len(text)`` if there is none."""
        offsets = range(
            max(len(text) - max(map(len, self.specials), default=0), 0), len(text)
        )
        return next(
            (start for start in offsets if text[start:] in self.special_starts),
            len(text),
        )


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file, raising ``ValueError`` unless it is plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    code_point_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), start=256)
    )
    token_to_bytes = {
        token: token.translate(code_point_to_byte).encode("latin-1")
        for token in model["vocab"]
    }
    merge_pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return build_vocabulary(
        {token_to_bytes[token]: token_id for token, token_id in model["vocab"].items()},
        [(token_to_bytes[left], token_to_bytes[right]) for left, right in merge_pairs],
        {token["content"]: token["id"] for token in added_tokens},
    )


def build_vocabulary(
    token_ids: dict[bytes, int],
    merges: Sequence[tuple[bytes, bytes]],
    special_tokens: dict[str, int],
) -> Vocabulary:
    """Build a vocabulary from token ids, merges in priority order, and special tokens.

    Special tokens are matched literally in input text, and none may contain another. No merge may
    use a token produced by a later merge, which holds for any trained merge list.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if any(
        rank_by_token.get(part, -1) > rank
        for rank, pair in enumerate(merges)
        for part in pair
    ):
        raise ValueError("A merge uses a token that a later merge makes.")
    if any(
        token in other for token, other in itertools.permutations(special_tokens, 2)
    ):
        raise ValueError("One special token contains another.")
    id_to_bytes = {token_id: token for token, token_id in token_ids.items()}
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    return Vocabulary(
        byte_ids=[token_ids[bytes([value])] for value in range(256)],
        ranks={
            (token_ids[left], token_ids[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        results=[token_ids[left + right] for left, right in merges],
        specials=special_tokens,
        token_bytes=[
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        longest_token=max(map(len, token_ids)),
        lookahead=compute_lookahead(merges),
        special=re.compile(f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"),
        special_starts=frozenset(
            token[:end] for token in special_tokens for end in range(len(token))
        ),
        basic_piece=_compile_piece_pattern(_BASIC_PLANE_END),
        any_piece=_compile_piece_pattern(_LETTER_PLANES_END),
    )


def compute_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return the number of bytes that must follow a token before later input cannot change it.

    Appended text can consume the last token as the left side of a merge. That can change the
    preceding token, but only through a later merge whose right side starts with the consumed token,
    and so on leftwards. The lookahead is the maximum number of bytes such a merge chain can span.
    """
    max_spans: dict[bytes, int] = {}
    for left, right in merges:
        right_span = max(
            max_spans.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        max_spans[left] = max(max_spans.get(left, 0), len(left) + right_span)
    return max(max_spans.values(), default=0)


@cache
def _compile_piece_pattern(end: int) -> re.Pattern:
    def format_ranges(ranges: list[tuple[int, int]]) -> str:
        return "".join(
            f"\\U{first:08x}-\\U{last:08x}" for first, last in ranges if first < end
        )

    return re.compile(
        _PRETOKENIZE_TEMPLATE.format(
            **{name: format_ranges(_code_point_ranges(name)) for name in _CHAR_CLASSES}
        )
    )


@cache
def _code_point_ranges(name: str) -> list[tuple[int, int]]:
    """Return the inclusive code point ranges of a character class.

    The ranges come from the ``tokenizers`` library, whose Unicode version differs from Python's.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, _LETTER_PLANES_END)]))
    matching_chars = normalizers.Replace(
        Regex(f"[^{_CHAR_CLASSES[name]}]+"), ""
    ).normalize_str(all_chars)
    runs = itertools.groupby(
        enumerate(map(ord, matching_chars)), lambda pair: pair[1] - pair[0]
    )
    return [(run[0][1], run[-1][1]) for run in (list(pairs) for _, pairs in runs)]
