"""Line-level deduplication: remove repeated runs of lines using a suffix array over line ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhash.llm.frames import (
    KEY_COLUMNS,
    digest,
    document_key,
    with_document_key,
    stored,
)
from starhash.llm.suffix_array import longest_previous_factors

MIN_RUN_CHARS = 20
# A line that occurs at least this often in the corpus is boilerplate rather than a chance match.
BOILERPLATE_COUNT = 10
_LOCATION_KEY = [*KEY_COLUMNS, "first_line"]


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Remove every run of whole lines that occurred earlier and has at least ``min_chars`` chars.

    Lines end at a newline, which counts as a character, and are compared exactly. A non-blank line
    that occurs at least ``BOILERPLATE_COUNT`` times qualifies regardless of its length; other short
    lines are removed only as part of a longer run. "Earlier" means in a document with a smaller id
    or higher up in the same document. The first occurrence of any line is always kept.

    Every row is returned, with its deduplicated ``text``, the ``removed_lines`` count and the
    maximal ``removed_runs`` (0-based line numbers, end exclusive). A null text stays null, and a
    fully duplicated text becomes empty. Null ids sort last, and texts that share an id are ordered
    by digest. Rows with the same id and text are treated as one document and get the same result.
    """
    return _update_row_columns(
        _remove_runs(docs, min_chars), "text", "removed_lines", "removed_runs"
    )


def strip_repeated_lines(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows left blank by removal."""
    is_unchanged = F.size("removed_runs") == 0
    has_content = F.col("text").rlike(r"\S")
    return _update_row_columns(
        _remove_runs(docs, min_chars).filter(is_unchanged | has_content), "text"
    )


def find_repeated_runs(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Return the key and sorted maximal ``runs`` of each document that repeats earlier lines.

    Identical segments are deduplicated first, so exact copies add no cost to the suffix array.
    """
    segments_df = stored(_candidate_segments(docs, min_chars))
    first_occurrence = F.min(F.struct(*_LOCATION_KEY, "lines")).alias("earliest")
    unique_segments_df = stored(
        segments_df.groupBy("content")
        .agg(first_occurrence)
        .select("content", "earliest.*")
    )
    duplicates_df = (
        segments_df.join(
            unique_segments_df.select(
                "content", F.struct(*_LOCATION_KEY).alias("original")
            ),
            "content",
        )
        .filter(F.struct(*_LOCATION_KEY) != F.col("original"))
        .select(
            *KEY_COLUMNS,
            F.col("first_line").alias("start"),
            F.col("end_line").alias("end"),
        )
    )
    runs_df = duplicates_df.unionByName(
        _find_partial_repeats(unique_segments_df, min_chars)
    )
    sorted_runs = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found")

    def is_maximal(run: Column, index: Column) -> Column:
        return ~run["end"].eqNullSafe(F.get("found", index - 1)["end"])

    maximal_runs = F.filter("found", is_maximal).alias("runs")
    return (
        runs_df.groupBy(*KEY_COLUMNS)
        .agg(sorted_runs)
        .select(*KEY_COLUMNS, maximal_runs)
    )


def _remove_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    runs = F.coalesce("runs", F.array().cast("array<struct<start:int,end:int>>"))
    joined_df = (
        with_document_key(docs)
        .join(stored(find_repeated_runs(docs, min_chars)), KEY_COLUMNS, "left")
        .select(
            "row", F.split("row.text", "\n").alias("lines"), runs.alias("removed_runs")
        )
        .withColumn("staying", _outside(F.col("lines"), F.col("removed_runs")))
    )
    removed_count = F.coalesce(
        F.array_size("lines") - F.array_size("staying"), F.lit(0)
    )
    return joined_df.select(
        "row",
        F.array_join("staying", "\n").alias("text"),
        removed_count.cast("long").alias("removed_lines"),
        "removed_runs",
    )


def _update_row_columns(df: DataFrame, *column_names: str) -> DataFrame:
    row = F.col("row")
    for name in column_names:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def _candidate_segments(docs: DataFrame, min_chars: int) -> DataFrame:
    """Split documents into segments at lines that occur only once, which no repeat can span."""
    texts_df = docs.select(
        *document_key(), F.monotonically_increasing_id().alias("row"), "text"
    )
    exploded_df = texts_df.select(
        *KEY_COLUMNS,
        "row",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    line_length = (F.length("line") + 1).alias("chars")
    content_cols = [
        digest(F.col("line")).alias("line"),
        F.col("line").rlike(r"(?U)\S").alias("visible"),
    ]
    lines_df = stored(
        exploded_df.select(*KEY_COLUMNS, "row", "line_no", line_length, *content_cols)
    )
    duplicate_counts_df = (
        lines_df.groupBy("line", "visible").count().filter(F.col("count") > 1)
    )
    is_boilerplate = F.col("visible") & (F.col("count") >= BOILERPLATE_COUNT)
    min_effective_length = F.when(is_boilerplate, min_chars).alias("least_chars")
    symbol = F.monotonically_increasing_id().alias("symbol")
    line_ids_df = stored(
        duplicate_counts_df.select("line", min_effective_length, symbol)
    )
    repeated_lines_df = lines_df.join(line_ids_df, "line").withColumn(
        "chars", F.greatest("chars", "least_chars")
    )

    cumulative_window = (
        Window.partitionBy("row")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segmented_df = repeated_lines_df.withColumns(
        {
            "stretch": F.col("line_no") - F.row_number().over(cumulative_window),
            "chars_so_far": F.sum("chars").over(cumulative_window),
        }
    )
    line_struct = F.struct("line_no", "symbol", "chars", "chars_so_far")
    return (
        segmented_df.groupBy("row", *KEY_COLUMNS, "stretch")
        .agg(
            F.min("line_no").alias("first_line"),
            (F.max("line_no") + 1).alias("end_line"),
            F.sum("chars").alias("stretch_chars"),
            F.sort_array(F.collect_list(line_struct)).alias("lines"),
        )
        .filter(F.col("stretch_chars") >= min_chars)
        .withColumn("content", digest(F.col("lines.symbol").cast("string")))
        .select(*_LOCATION_KEY, "end_line", "lines", "content")
    )


def _find_partial_repeats(unique_segments_df: DataFrame, min_chars: int) -> DataFrame:
    """Find runs of at least ``min_chars`` characters that repeat across or within segments."""
    symbols_df = stored(
        unique_segments_df.orderBy(*_LOCATION_KEY)
        .select(
            *KEY_COLUMNS,
            (F.col("first_line") + F.size("lines")).alias("end_line"),
            "lines",
        )
        .select(*KEY_COLUMNS, "end_line", F.inline("lines"))
        .withColumn("remaining", F.col("end_line") - F.col("line_no"))
        .withColumn("position", F.monotonically_increasing_id())
    )
    repeats_df = longest_previous_factors(symbols_df).filter(F.col("repeated") > 0)
    last_lines_df = symbols_df.select("position", "chars_so_far").toDF(
        "last", "chars_at_end"
    )
    return (
        repeats_df.withColumn("last", F.col("position") + F.col("repeated") - 1)
        .join(last_lines_df, "last")
        .join(symbols_df, "position")
        .filter(
            F.col("chars_at_end") - F.col("chars_so_far") + F.col("chars") >= min_chars
        )
        .select(
            *KEY_COLUMNS,
            F.col("line_no").alias("start"),
            (F.col("line_no") + F.col("repeated")).cast("int").alias("end"),
        )
    )


def _outside(lines: Column, runs: Column) -> Column:
    """Return the lines not covered by any run. Runs must be sorted and may overlap."""
    gap_starts = F.array_prepend(runs["end"], 0)
    gap_ends = F.array_append(runs["start"], F.array_size(lines))

    def slice_lines(start: Column, end: Column) -> Column:
        return F.slice(lines, start + 1, F.greatest(end - start, F.lit(0)))

    return F.flatten(F.zip_with(gap_starts, gap_ends, slice_lines))
