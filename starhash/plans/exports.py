"""Export the result tables as sorted CSV files under ``exports/``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhash.operators import ordering
from starhash.plans import alerting, clients, indicators, offers
from starhash.plans.run import Run
from starhash.plans.stage import Stage
from starhash.sources.storage import materialise


def export_tables(run: Run) -> dict[str, DataFrame]:
    """Overwrite each table's export directory, then read back and return the exported rows.

    Sorting uses range partitioning, so reading the part files in name order gives the global order.
    """
    # Round before sorting: equal scores built from different ranks can differ by floating-point error.
    rounded_index = F.round("performance_index", 10)
    sort_orders = [
        (indicators.kpi_daily, ["event_date"]),
        (offers.offers_daily, ["event_date", F.desc("transactions"), "offer_code"]),
        (offers.offer_performance_index, [rounded_index.desc(), "offer_code"]),
        (clients.blocked_clients, [F.desc("failures"), "subscriber"]),
        (alerting.alerts_blind, ["slot"]),
    ]
    run.share(indicators.offer_tallies.name, indicators.slot_impact.name)
    jobs = {
        stage.name: partial(_export_table, stage, order) for stage, order in sort_orders
    }
    return dict(zip(jobs, run.side_by_side(*jobs.values())))


def with_row_numbers(exported_df: DataFrame) -> DataFrame:
    """Add ``row_no``, the 1-based position of each row across the exported files."""
    sort_keys = {
        "_file": F.col("_metadata.file_name"),
        "_row": F.monotonically_increasing_id(),
    }
    numbered_df = ordering.number_rows(
        materialise(exported_df.withColumns(sort_keys)), list(sort_keys), "row_no"
    )
    return numbered_df.withColumn("row_no", F.col("row_no").cast("long")).drop(
        *sort_keys
    )


def _export_table(stage: Stage, order: list[Column | str], run: Run) -> DataFrame:
    output_table = run.serving_table(f"exports/{stage.name}", stage.schema, "csv")
    return output_table.replace(stage(run).orderBy(*order))
