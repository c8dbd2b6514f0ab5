"""Helpers for building small inputs and comparing tables."""

from __future__ import annotations

import io
import os
import re
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starhash import HashKey
from starhash.queries import sql
from starhash.sources.inputs import RECORD_SCHEMA, SCHEMAS

# Dummy key. All subscriber numbers and records in the tests are also synthetic.
TEST_HASH_KEY = HashKey("k" * 32)


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def record(event_time: object = "2026-07-01 10:00:00", **fields: object) -> dict:
    """Build a raw record for a successful purchase, with optional field overrides."""
    return {
        "event_time": None if event_time is None else str(event_time),
        "service_class": "100",
        "subscriber": "555000",
        "offer": "A",
        "price": "1.000",
        "result_code": "0",
        "msg": "success",
        "short_code": "*1#",
        "params": "",
        "source_file": "first.cdr",
        **fields,
    }


def failure(event_time: object = "2026-07-01 10:00:00", **fields: object) -> dict:
    return record(event_time, **{"msg": "refused", "result_code": "", **fields})


def make_half_hour_slots(
    count: int, start: str = "2026-07-01 00:00:00"
) -> list[datetime]:
    return [
        datetime.fromisoformat(start) + timedelta(minutes=30 * step)
        for step in range(count)
    ]


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples and a Spark DDL schema. Timestamps are UTC."""
    fields = to_arrow_schema(StructType.fromDDL(schema), timestamp_utc=False)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(fields.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, fields)


def make_df(spark: SparkSession, rows: list, schema: str = RECORD_SCHEMA) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_inputs(input_dir: Path, **tables: list) -> str:
    """Write the input tables as Parquet and return the directory. Omitted tables are empty."""
    input_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    return connection


def get_expected_pandas(query_name: str, input_dir: str) -> pd.DataFrame:
    """Run the named reference SQL query on an input directory and return the result."""
    return to_pandas(get_expected_arrow(query_name, input_dir))


def get_expected_arrow(query_name: str, input_dir: str) -> pa.Table:
    with connect_duckdb(input_dir) as connection:
        return connection.sql(
            sql.build_statement(query_name, TEST_HASH_KEY)
        ).to_arrow_table()


def capture_parquet_scans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Run ``action`` and return the columns of each Parquet scan in its final query plans."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = run_marker_query()
    action()
    executions = [
        status_store.execution(execution_id)
        for execution_id in range(start_id, run_marker_query())
    ]
    scans = []
    for plan in (
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ):
        outputs = set(re.findall(r"Scan parquet.*\nOutput \[\d+\]: \[(.*)\]", plan))
        scans += [re.sub(r"#\d+L?", "", output) for output in outputs]
    return scans


def to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_pandas(table: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    return table if isinstance(table, pd.DataFrame) else to_arrow(table).to_pandas()


def collect_sorted_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    arrow_table = to_arrow(table.select(*columns) if columns else table)
    rows = [tuple(row.values()) for row in arrow_table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(table: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        table.explain(mode)
    return buffer.getvalue()


def assert_same_rows(actual: object, expected: object) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    left, right = to_pandas(actual), to_pandas(expected)
    assert list(left.columns) == list(right.columns)
    sort_columns = sorted(left.columns, key=lambda name: left[name].dtype.kind == "f")
    left, right = (
        pdf.sort_values(sort_columns, ignore_index=True) for pdf in (left, right)
    )
    pd.testing.assert_frame_equal(
        left, right, check_dtype=False, rtol=1e-10, atol=1e-10
    )
