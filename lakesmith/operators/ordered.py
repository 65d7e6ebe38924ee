"""Values carried along an order: as-of joins, previous and next rows, without a whole group in one task.

A window over a key sends all its rows to one task, and joining a key's events to each other makes all their
pairs.  Here rows are range-partitioned by key and order, so a key with many rows spans several slices.  Each
slice carries values forward on its own; what the slices before it hand over is one row per slice at most.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.session import work_dir

# Rows that a value may come from: up to the row itself, before it, or with a smaller order value.
FRAMES = {"current": ("rowsBetween", 0), "previous": ("rowsBetween", -1), "smaller": ("rangeBetween", -1)}


def carry_forward(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], carried: Mapping[str, Column], frame: str = "current"
) -> DataFrame:
    """Add to every row the last non-null value of each ``carried`` expression so far, per key.

    ``order`` columns sort ascending, nulls first; together they must tell apart rows that hand on different
    values.  ``frame`` is ``current`` (the row itself counts), ``previous`` (rows before it) or ``smaller`` (only
    rows with a smaller value of the single, integer ``order`` column).  Null keys form one group.  To hand on a
    null, wrap the value in a struct.  To look ahead instead of back, order by negated values.
    """
    spark = rows.sparkSession
    # Range bounds come from a sample, so the slices are written once; both readers below see the same ones.
    path = work_dir(spark, "ordered-slices")
    rows.repartitionByRange(*keys, *order).withColumn("_slice", F.spark_partition_id()).write.parquet(path)
    slices = spark.read.parquet(path)

    between, last = FRAMES[frame]
    window = getattr(Window.partitionBy("_slice", *keys).orderBy(*order), between)(Window.unboundedPreceding, last)
    local = slices.withColumns({name: F.last(value, ignorenulls=True).over(window) for name, value in carried.items()})

    at = F.struct(*order)
    ends = slices.groupBy("_slice", *keys).agg(*(
        F.max_by(value, F.when(value.isNotNull(), at)).alias(f"_end_{name}") for name, value in carried.items()
    ))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(
        F.col("_slice").alias("_to"), *(F.col(k).alias(f"_key_{k}") for k in keys),
        *(F.last(f"_end_{name}", ignorenulls=True).over(before).alias(f"_in_{name}") for name in carried),
    ).where(" or ".join(f"_in_{name} is not null" for name in carried))
    # Only the first key of a slice can come from the slice before: this table has a row per slice at most.
    same = [F.col("_slice") == F.col("_to"), *(F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys)]
    return local.join(F.broadcast(handed), same, "left").select(
        *rows.columns, *(F.coalesce(name, f"_in_{name}").alias(name) for name in carried)
    )
