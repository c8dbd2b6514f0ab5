"""Parse the lines of record files into fields and assign a rejection reason to invalid lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhash.functions import lines as line_format
from starhash.functions import parsing
from starhash.operators.cleaning import with_pushdown_barrier
from starhash.vocabulary import RAW_FIELDS

BLANK = "blank"
BAD_QUOTING = "bad_quoting"
TOO_MANY_FIELDS = "too_many_fields"
BAD_TIME = "bad_time"
ACCEPTED = "accepted"
REJECTIONS = (BAD_QUOTING, TOO_MANY_FIELDS, BAD_TIME)
VERDICTS = (BLANK, *REJECTIONS, ACCEPTED)


def split_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the nine raw fields and add ``field_count`` and ``verdict``.

    Each line is parsed independently, so an unclosed quote cannot affect subsequent lines.
    """
    line, fields = F.col("line"), F.col("fields")
    field_cols = {
        name: line_format.field_value(fields, i) for i, name in enumerate(RAW_FIELDS)
    }
    verdict = (
        F.when(F.trim(line) == "", BLANK)
        .when(fields.isNull(), BAD_QUOTING)
        .when(F.size(fields) > len(RAW_FIELDS), TOO_MANY_FIELDS)
        .when(parsing.timestamp(field_cols["event_time"]).isNull(), BAD_TIME)
        .otherwise(ACCEPTED)
    )
    trimmed_df = lines.withColumn(
        "line", line_format.strip_carriage_return(F.col("line_text"))
    )
    parsed_df = with_pushdown_barrier(
        trimmed_df, "fields", line_format.split_fields(line)
    )
    validated_df = with_pushdown_barrier(parsed_df, "verdict", verdict)
    return validated_df.withColumns({**field_cols, "field_count": F.size(fields)}).drop(
        "line", "fields"
    )


def well_formed_records(parsed_df: DataFrame) -> DataFrame:
    """Return raw records from well-formed lines. Invalid timestamps are handled during cleaning."""
    well_formed_df = parsed_df.filter(F.col("verdict").isin(ACCEPTED, BAD_TIME))
    return well_formed_df.select(*RAW_FIELDS, F.col("file_name").alias("source_file"))


def rejected_lines(
    parsed_df: DataFrame, reasons: tuple[str, ...] = REJECTIONS
) -> DataFrame:
    """Return the lines to quarantine, with their source, text and rejection ``reason``."""
    rejected_df = parsed_df.filter(F.col("verdict").isin(*reasons))
    return rejected_df.drop(*RAW_FIELDS, "field_count").withColumnRenamed(
        "verdict", "reason"
    )


def verdict_counts() -> list[Column]:
    """Return aggregate expressions that count parsed lines in total and by verdict."""
    by_verdict = [
        F.count_if(F.col("verdict") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    return [F.count("*").alias("line_count"), *by_verdict]


def validate_files(parsed_df: DataFrame) -> DataFrame:
    """Summarise each file: counts by verdict, padded line count and first rejected line number."""
    verdict = F.col("verdict")
    is_padded = (verdict == ACCEPTED) & (F.col("field_count") < len(RAW_FIELDS))
    return parsed_df.groupBy("file_name").agg(
        *verdict_counts(),
        F.count_if(is_padded).alias("padded"),
        F.min(F.when(verdict.isin(*REJECTIONS), F.col("line_no"))).alias(
            "first_rejected_line"
        ),
    )
