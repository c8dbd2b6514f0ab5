"""Union tables with different schemas, and upsert one table into another."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values of the outcome column.
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def union_with_label(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union tables by name, with each table's label in ``label_column``; missing columns are null."""
    labelled = [
        df.withColumn(label_column, F.lit(label)) for label, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    protected: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, returning one row per key with its ``outcome``.

    Keys must be unique on both sides. Matched rows take every incoming value, including nulls,
    except in the ``protected`` columns, which keep the stored value even if it is null.
    """
    value_columns = [name for name in stored.columns if name not in keys]
    target = stored.select(*keys, F.struct(*value_columns).alias("old"))
    source = incoming.select(*keys, F.struct(*value_columns).alias("new"))
    old, new = F.col("old"), F.col("new")
    merged_columns = {
        name: (F.coalesce(old, new) if name in protected else F.coalesce(new, old))[
            name
        ]
        for name in value_columns
    }
    outcome = F.when(old.isNull(), INSERTED).when(new.isNull(), KEPT).otherwise(UPDATED)
    joined = target.join(source, list(keys), "full")
    return joined.withColumns(merged_columns).select(
        *stored.columns, outcome.alias("outcome")
    )
