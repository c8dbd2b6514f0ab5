"""Test that ranks and quantiles match pandas on the single-task and range-partitioned paths."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starhash.operators import ordering
from tests.support import assert_same_rows, make_df, to_pandas


@pytest.fixture(params=["one task", "ranges"])
def rows(request, spark, monkeypatch):
    """Return skewed data: a third of the rows share one value, and one group has a single row."""
    session = spark.newSession()
    if request.param == "ranges":
        monkeypatch.setattr(ordering, "ONE_TASK_ROWS", 0)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(5)
    data = [
        (
            f"k{i}",
            rng.choice("aab"),
            rng.randrange(-200, 200) / 4 * (i % 3),
            rng.randrange(4),
        )
        for i in range(600)
    ]
    return make_df(
        session, [*data, ("lone", "", 1.5, 2)], "id string, g string, x double, n long"
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_percentile_ranks_average_ties(rows, by):
    expected = to_pandas(rows)
    groups = expected.groupby(by) if by else expected
    expected[["x_rank", "n_rank"]] = groups[["x", "n"]].rank(pct=True)
    assert_same_rows(
        ordering.percentile_ranks(rows, {"x_rank": "x", "n_rank": "n"}, by), expected
    )


def test_row_numbers_are_assigned_per_group(rows):
    expected = to_pandas(rows).sort_values(["x", "id"], ascending=[False, True])
    expected["place"] = expected.groupby("g").cumcount() + 1
    assert_same_rows(
        ordering.number_rows(rows, [F.desc("x"), "id"], "place", ["g"]), expected
    )


@pytest.mark.parametrize("share", ["0", "0.5", "0.8512", "1"])
def test_quantiles_interpolate_linearly(rows, share):
    expected = to_pandas(rows)["x"].quantile(float(share))
    assert ordering.quantile(rows, "x", Fraction(share)) == pytest.approx(expected)


def test_range_boundaries_split_rows_evenly(rows):
    sorted_ids = sorted(to_pandas(rows)["id"])
    assert ordering.range_boundaries(rows, "id", 3) == [
        sorted_ids[200],
        sorted_ids[400],
    ]
