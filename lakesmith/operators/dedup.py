"""Batch de-duplication and latest-row-per-key operators.

Those by key are aggregations with a map-side partial step, so a key that holds a large share of the
rows is combined inside each input task before the shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DoubleType, FloatType


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact copies collapse to one row.

    Rows are dealt out before they are compared.  Otherwise every input task would first keep all of its different
    rows in memory, which are nearly all rows where copies are few.
    """
    # Zeros of either sign are equal, and so are all NaN: Spark rewrites such columns before it compares them.
    keys = [f.name for f in df.schema if isinstance(f.dataType, AtomicType) and not isinstance(f.dataType, (FloatType, DoubleType))]
    return df.repartition(*(F.col(f"`{k}`") for k in keys)).distinct() if keys else df.distinct()


def duplicate_identities(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Identities (``keys``) seen in more than one row, with their number of rows.

    Null key values group like any other value.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest (later columns break ties).

    ``max_by`` over a struct of the whole row is a partial-aggregate-friendly reduction, so a hot key
    is reduced to one candidate per input task before any shuffle.
    """
    cols = df.columns
    order_key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order_key).alias("_row"))
    return best.select("_row.*")


def rows_at_max(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Every row whose ``order_col`` equals the maximum of its key (ties are all kept).

    The maximum is found with a partial aggregate and joined back on (key, value), so no window
    has to buffer a whole key group.
    """
    tops = df.groupBy(*keys).agg(F.max(order_col).alias("_top"))
    cond = [df[k].eqNullSafe(tops[k]) for k in keys] + [df[order_col] == tops["_top"]]
    return df.join(tops, cond, "left_semi")
