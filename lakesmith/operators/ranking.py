"""Rank and dense rank within groups without gathering a group into one task.

``Window.partitionBy(g)`` sends every row of a group to one task, which fails to scale when one group
holds a large share of the data.  Here the distinct (group, order value) pairs are counted with a
partial aggregate, range-partitioned on (group, order) so a hot group is split across many tasks,
ranked inside each slice, and shifted by the totals of the earlier slices of the same group.
Only the small table of slice totals is windowed per group, and it holds at most one row per slice.
The slices are written once to the shared work folder: it cuts the lineage and keeps the sampled
range bounds fixed for every later use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.session import work_dir


def rank_within(
    df: DataFrame,
    groups: Sequence[str],
    order: str,
    rank_col: str | None = "rank",
    dense_col: str | None = "dense_rank",
    slices: int | None = None,
) -> DataFrame:
    """Add SQL ``rank()``/``dense_rank()`` over ``PARTITION BY groups ORDER BY order ASC NULLS FIRST``.

    Groups compare nulls as equal (one null group), matching window semantics.
    """
    if order in groups:
        # Ordering by a column that is constant within each group makes every row a tie.
        out = df
        if rank_col:
            out = out.withColumn(rank_col, F.lit(1))
        if dense_col:
            out = out.withColumn(dense_col, F.lit(1))
        return out
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    g = list(groups)
    keyed = df.withColumn("_o", F.col(order))
    counts = keyed.groupBy(*g, "_o").agg(F.count(F.lit(1)).alias("_n"))
    sort_cols = [F.col(c).asc_nulls_first() for c in g] + [F.col("_o").asc_nulls_first()]
    sliced = counts.repartitionByRange(n, *sort_cols).withColumn("_pid", F.spark_partition_id())

    in_slice = Window.partitionBy("_pid", *g).orderBy(F.col("_o").asc_nulls_first())
    before = in_slice.rowsBetween(Window.unboundedPreceding, -1)
    whole_slice = Window.partitionBy("_pid", *g)
    local = sliced.select(
        *g,
        "_o",
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        (F.row_number().over(in_slice) - 1).alias("_keys_before"),
        F.sum("_n").over(whole_slice).alias("_slice_rows"),
        F.count(F.lit(1)).over(whole_slice).alias("_slice_keys"),
    )
    # Range bounds come from a sample, so the slices are written once and both branches below read
    # the same slices (recomputing them could draw different bounds).
    path = f"{work_dir(spark, 'rank-slices')}/slices"
    local.write.parquet(path)
    local = spark.read.parquet(path)
    totals = local.where(F.col("_keys_before") == 0).select("_pid", *g, "_slice_rows", "_slice_keys")
    earlier = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # Every derived table gets its own column names, so no join below is a self-join.
    offsets = totals.select(
        F.col("_pid").alias("_opid"),
        *[F.col(c).alias(f"_og{i}") for i, c in enumerate(g)],
        F.coalesce(F.sum("_slice_rows").over(earlier), F.lit(0)).alias("_rows_off"),
        F.coalesce(F.sum("_slice_keys").over(earlier), F.lit(0)).alias("_keys_off"),
    )
    on = [F.col("_pid") == F.col("_opid")] + [F.col(c).eqNullSafe(F.col(f"_og{i}")) for i, c in enumerate(g)]
    ranks = local.join(offsets, on, "inner").select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(g)],
        F.col("_o").alias("_ro"),
        (F.lit(1) + F.col("_rows_before") + F.col("_rows_off")).cast("int").alias("_rank"),
        (F.lit(1) + F.col("_keys_before") + F.col("_keys_off")).cast("int").alias("_dense"),
    )
    back = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(g)] + [F.col("_o").eqNullSafe(F.col("_ro"))]
    joined = keyed.join(ranks, back, "inner")
    out = [F.col(c) for c in df.columns]
    if rank_col:
        out.append(F.col("_rank").alias(rank_col))
    if dense_col:
        out.append(F.col("_dense").alias(dense_col))
    return joined.select(*out)
