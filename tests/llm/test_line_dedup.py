"""Tests for the suffix array and line deduplication, using brute force as a reference."""

import os
import random
from collections import Counter, defaultdict

from starhash.llm import queries
from starhash.llm.line_dedup import (
    BOILERPLATE_COUNT,
    MIN_RUN_CHARS,
    remove_repeated_lines,
)
from starhash.llm.suffix_array import longest_previous_factors, build_suffix_array
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, load_sample_texts
from tests.support import data_dir, make_df, collect_sorted_rows


def common_prefix_length(left: list, right: list) -> int:
    return len(os.path.commonprefix([left, right]))


def build_suffixes_and_symbols(spark):
    rng = random.Random(1)
    base = rng.choices(range(3), k=23)
    sequences = [base, base[4:19] + [2, 2], [0] * 13, base, [1]]
    sequences += [rng.choices(range(2), k=rng.randint(1, 12)) for _ in range(15)]
    suffixes = [
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    ]
    rows = [
        (position, suffix[0], len(suffix)) for position, suffix in enumerate(suffixes)
    ]
    return suffixes, make_df(spark, rows, "position long, symbol long, remaining int")


def brute_force_dedup(texts: list[str], min_chars: int) -> list[str]:
    suffixes_by_first_line = defaultdict(list)
    results = []
    counts = Counter(
        line for text in texts for line in text.split("\n") if line.strip()
    )
    boilerplate = {line for line, count in counts.items() if count >= BOILERPLATE_COUNT}
    for text in texts:
        lines, deleted = text.split("\n"), set()
        for start in range(len(lines)):
            previous_suffixes = suffixes_by_first_line[lines[start]]
            run_length = max(
                (
                    common_prefix_length(lines[start:], suffix)
                    for suffix in previous_suffixes
                ),
                default=0,
            )
            run = lines[start : start + run_length]
            if sum(
                len(line) + 1 for line in run
            ) >= min_chars or boilerplate.intersection(run):
                deleted.update(range(start, start + run_length))
            previous_suffixes.append(lines[start:])
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in deleted)
        )
    return results


def test_suffix_array_and_lcp_match_brute_force(spark, scattered):
    suffixes, symbols_df = build_suffixes_and_symbols(spark)
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp = [
        0,
        *(
            common_prefix_length(suffixes[a], suffixes[b])
            for a, b in zip(order, order[1:])
        ),
    ]
    suffix_array_df, size = build_suffix_array(symbols_df)
    assert collect_sorted_rows(suffix_array_df) == list(zip(range(size), order, lcp))


def test_longest_previous_factors_are_resolved_across_blocks(spark):
    suffixes, symbols_df = build_suffixes_and_symbols(spark)
    expected = [
        max(
            (common_prefix_length(suffix, previous) for previous in suffixes[:i]),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert collect_sorted_rows(
        longest_previous_factors(symbols_df, block_entries=6)
    ) == list(enumerate(expected))


def test_deletions_match_brute_force(spark, scattered):
    rng = random.Random(2)
    line_pool = [
        "",
        "}",
        "é😀",
        "short",
        "a longer line",
        "a line that is long enough alone",
    ]
    texts = [
        "\n".join(rng.choice([*line_pool, str(rng.random())]) for _ in range(num_lines))
        for num_lines in rng.choices(range(1, 15), k=70)
    ]
    texts += [texts[3]] * 30 + [texts[5] + "\nmore", "first\n" + texts[8]]
    result_df = remove_repeated_lines(
        documents(spark, list(enumerate(texts))[::-1]), min_chars=18
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(
        enumerate(brute_force_dedup(texts, 18))
    )


def test_query_matches_brute_force(spark):
    ids, texts = zip(*sorted(load_sample_texts("sf0.01").items()))
    actual = collect_sorted_rows(
        queries.deduplicated_lines(spark, data_dir("sf0.01")), "doc_id", "text"
    )
    assert actual == list(zip(ids, brute_force_dedup(texts, MIN_RUN_CHARS)))
    assert actual != list(zip(ids, texts))


def test_removes_short_boilerplate_but_keeps_blank_lines_and_incidental_matches(spark):
    texts = [f"top {i}\nShare this\nmiddle {i}\n \nend {i}" for i in range(10)]
    texts += [f"question {i}\nYes.\nanswer {i}" for i in range(9)]
    expected = [texts[0], *(text.replace("Share this\n", "") for text in texts[1:])]
    result_df = remove_repeated_lines(documents(spark, list(enumerate(texts))))
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(enumerate(expected))


def test_handles_nulls_duplicates_and_long_texts(spark):
    notice = "All rights are reserved by nobody."
    long_line = "y" * 1_000_000
    rows = [
        (None, f"own\n{notice}"),
        (1, None),
        (2, ""),
        (3, ""),
        (4, notice),
        (4, notice),
    ]
    rows += [
        (5, f"{notice}\nmiddle\n{notice}"),
        (6, f"{long_line}\n{long_line}\n{long_line}"),
        (7, notice),
    ]
    actual = remove_repeated_lines(documents(spark, rows))
    assert actual.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "removed_lines",
        "removed_runs",
    ]
    actual = sorted(actual.collect(), key=lambda row: row.doc_id or 0)
    assert all(tuple(row[2:-2]) == CONFLICTING_COLUMNS for row in actual)
    assert [(*row[:2], *row[-2:]) for row in actual] == [
        (None, "own", 1, [(1, 2)]),
        (1, None, 0, []),
        (2, "", 0, []),
        (3, "", 0, []),
        (4, notice, 0, []),
        (4, notice, 0, []),
        (5, "middle", 2, [(0, 1), (2, 3)]),
        (6, long_line, 2, [(1, 3)]),
        (7, "", 1, [(0, 1)]),
    ]
