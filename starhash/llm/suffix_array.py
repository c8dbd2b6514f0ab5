"""Distributed suffix array and longest common prefix (LCP) array for finding repeated substrings.

The input is a set of sequences with one row per symbol: ``position`` (unique, and consecutive
within a sequence), ``symbol`` (a non-negative long) and ``remaining`` (the number of symbols from
this position to the end of the sequence). Suffixes do not cross sequence boundaries.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhash.llm.frames import numbered, stored

ENTRIES_PER_BLOCK = 1 << 14
_END_SENTINEL = -1
_ENTRY_SCHEMA = "rank long, position long, lcp long, repeated long, is_open boolean"


def build_suffix_array(symbols: DataFrame) -> tuple[DataFrame, int]:
    """Return the suffix array (``rank``, ``position``, ``lcp`` with the previous suffix) and its size.

    Ties between equal suffixes are broken by position, which also avoids skew in the sort.
    """
    levels = _prefix_doubling_levels(symbols)
    resolved_df = reduce(DataFrame.union, (level.filter("settles") for level in levels))
    suffixes_df = resolved_df.select("path", "position", "remaining")
    ranked_df, num_suffixes = numbered(suffixes_df, ["path", "position"], "rank")
    return _with_lcp(ranked_df, levels), num_suffixes


def longest_previous_factors(
    symbols: DataFrame, block_entries: int = ENTRIES_PER_BLOCK
) -> DataFrame:
    """Return the length of the longest substring at each ``position`` that also starts earlier.

    The suffixes in an LCP interval of depth d share d symbols, so all but the earliest repeat that
    many; ``repeated`` is the maximum such depth. Each task resolves the intervals contained in one
    block of the array. At most two entries per depth belong to intervals that cross the block
    boundary, and only those are merged with entries from neighbouring blocks in the next round.
    """
    entries_df, num_suffixes = build_suffix_array(symbols)
    entries_df = entries_df.withColumn("repeated", F.lit(0).cast("long"))
    resolved_dfs, block_span = [], block_entries
    while True:
        blocks = entries_df.withColumn(
            "block", F.expr(f"rank div {block_span}")
        ).groupBy("block")
        entries_df = blocks.applyInArrow(_resolve_lcp_intervals, _ENTRY_SCHEMA)
        if block_span >= num_suffixes:
            return reduce(DataFrame.union, resolved_dfs, entries_df).select(
                "position", "repeated"
            )
        entries_df = stored(entries_df)
        resolved_dfs.append(entries_df.filter(~F.col("is_open")))
        entries_df = entries_df.filter("is_open")
        block_span = block_span * block_entries


def _prefix_doubling_levels(symbols: DataFrame) -> list[DataFrame]:
    """Run prefix doubling, where ``name`` at level k orders suffixes by their first 2**k symbols.

    Each suffix accumulates its names in ``path`` until no longer prefix can change its rank, which
    is flagged by ``settles``. Sorting by path then sorts the suffixes. Fully resolved sequences are
    dropped from later iterations, so one long repeat does not force the rest to be reprocessed.
    """
    named_df = symbols.select(
        "position",
        "remaining",
        F.col("symbol").alias("name"),
        F.array("symbol").alias("path"),
        F.lit(True).alias("tied"),
        F.lit(False).alias("settles"),
    )
    levels = [stored(_with_successor_names(named_df, 1))]
    while True:
        prefix_length = 2 ** len(levels)
        active_df = levels[-1].filter("active")
        still_tied = (F.count("*") > 1) & (F.max("remaining") > prefix_length)
        pairs_df = active_df.groupBy("name", "follower").agg(
            still_tied.alias("still_tied")
        )
        new_names_df = stored(
            pairs_df.orderBy("name", "follower").withColumn(
                "new", F.monotonically_increasing_id()
            )
        )
        named_df = active_df.join(new_names_df, ["name", "follower"]).select(
            "position",
            "remaining",
            F.col("new").alias("name"),
            F.when(F.col("tied"), F.array_append("path", F.col("new"))).alias("path"),
            F.col("still_tied").alias("tied"),
            (F.col("tied") & ~F.col("still_tied")).alias("settles"),
        )
        if not new_names_df.filter("still_tied").count():
            return [
                level.select(*named_df.columns) for level in [*levels, stored(named_df)]
            ]
        levels.append(stored(_with_successor_names(named_df, prefix_length)))


def _with_successor_names(named_df: DataFrame, prefix_length: int) -> DataFrame:
    sequence_window = Window.partitionBy("end").orderBy("position")
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return named_df.withColumn("end", F.col("position") + F.col("remaining")).select(
        *named_df.columns,
        F.lead("name", prefix_length, _END_SENTINEL)
        .over(sequence_window)
        .alias("follower"),
        F.max("tied").over(unbounded_window).alias("active"),
    )


def _with_lcp(ranked_df: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Compute each suffix's ``lcp`` with the previous suffix in rank order.

    Adjacent suffixes whose paths first differ at level k share at least 2**(k-1) symbols. The rest
    of the common prefix is found by comparing names at lower levels.
    """
    previous_df = ranked_df.select(
        (F.col("rank") + 1).alias("rank"),
        F.col("path").alias("other_path"),
        F.col("position").alias("other"),
        F.col("remaining").alias("other_remaining"),
    )
    path_matches = F.zip_with(
        "path", "other_path", lambda left, right: left.eqNullSafe(right)
    )
    mismatch_level = F.coalesce(F.array_position(path_matches, False) - 1, F.lit(0))
    level = F.col("level")
    lcp_lower_bound = (
        F.when(level < 0, F.col("remaining"))
        .when(level > 0, F.pow(2, level - 1).cast("long"))
        .otherwise(0)
    )
    adjacent_df = stored(
        ranked_df.join(previous_df, "rank", "left")
        .withColumn("level", mismatch_level)
        .select(
            "rank",
            "position",
            "other",
            "level",
            F.least("remaining", "other_remaining").alias("most"),
            lcp_lower_bound.alias("lcp"),
        )
    )
    inexact_df = adjacent_df.filter(level > 1)
    for lower_level in reversed(range(len(levels) - 2)):
        for side in ("position", "other"):
            names_df = (
                levels[lower_level]
                .select("position", "name")
                .toDF("at", f"name_after_{side}")
            )
            keyed_df = inexact_df.withColumn("at", F.col(side) + F.col("lcp"))
            inexact_df = keyed_df.join(names_df, "at", "left")
        names_match = F.col("name_after_position") == F.col("name_after_other")
        extended_lcp = F.col("lcp") + F.when(names_match, 2**lower_level).otherwise(0)
        inexact_df = inexact_df.withColumn("lcp", F.least(extended_lcp, "most")).select(
            *adjacent_df.columns
        )
    return (
        adjacent_df.filter(level <= 1)
        .union(inexact_df)
        .select("rank", "position", "lcp")
    )


def _resolve_lcp_intervals(block: pa.Table) -> pa.Table:
    """Resolve the LCP intervals within a block in one pass, using a monotonic stack.

    Unresolved entries are flagged ``is_open`` and get their ``lcp`` with the previous open entry.
    """
    block = block.sort_by("rank")
    lcp = block["lcp"].to_numpy().copy()
    positions = block["position"].to_numpy().tolist()
    repeated = block["repeated"].to_numpy().tolist()
    stack = []
    for index, depth in enumerate(lcp.tolist()):
        while stack and positions[stack[-1][0]] > positions[index]:
            popped_index, popped_depth = stack.pop()
            repeated[popped_index] = max(repeated[popped_index], depth)
            depth = min(depth, popped_depth)
        if stack:
            repeated[index] = max(repeated[index], depth)
        stack.append((index, depth))

    left_min_lcp = np.minimum.accumulate(lcp)
    right_min_lcp = np.append(
        np.minimum.accumulate(lcp[:0:-1])[::-1], np.iinfo(np.int64).max
    )
    is_open = np.array(repeated) < np.maximum(left_min_lcp, right_min_lcp)
    lcp[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    result_columns = {"lcp": lcp, "repeated": repeated, "is_open": is_open}
    return pa.table(
        {"rank": block["rank"], "position": block["position"], **result_columns}
    )
