"""Row-level changes on snapshot tables: upsert, update-only merge, conditional update and delete,
and change-feed capture.

Parquet has no transaction log, so a change is a function from the old snapshot to a new one; callers
write the result to a new location (never over the folder the plan is reading).  One writer per table
is assumed and no isolation is promised.

Merge rules: a null key never matches; every target row of a matched key is updated; the update
takes the source value even when it is null (presence markers decide, not ``coalesce``); two source
rows matching one target row fail the job inside the plan; maps are replaced whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.session import work_dir

_T = "_in_target"
_S = "_in_source"


def _merge_join(target: DataFrame, source: DataFrame, key: str, shared: Sequence[str], how: str):
    """Join target and source on non-null keys.

    Rows with a null key can never match, so they bypass the join: they would otherwise all hash to
    one join partition, and a full outer join cannot be split by adaptive skew handling.  They are
    added back after the join with the same columns (target-only or source-only rows).
    """
    t = target.withColumn(_T, F.lit(True))
    t_keyed, t_null = t.where(F.col(key).isNotNull()), t.where(F.col(key).isNull())
    # Source rows per key, counted where the source is already partitioned by key for the join.
    s_keyed = source.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_s_key"),
        *[F.col(c).alias(f"_s_{c}") for c in shared],
        F.count(F.lit(1)).over(Window.partitionBy(F.col(key))).alias("_s_per_key"),
    ).withColumn(_S, F.lit(True))
    s_null = source.where(F.col(key).isNull()).select(
        F.col(key).alias("_s_key"), *[F.col(c).alias(f"_s_{c}") for c in shared], F.lit(1).cast("long").alias("_s_per_key")
    ).withColumn(_S, F.lit(True))
    j = t_keyed.join(s_keyed, t_keyed[key] == s_keyed["_s_key"], how)
    # Null-key target rows stay as they are; null-key source rows are unmatched source rows.
    j = j.unionByName(t_null, allowMissingColumns=True)
    if how == "full_outer":
        j = j.unionByName(s_null, allowMissingColumns=True)
    matched = F.coalesce(F.col(_T), F.lit(False)) & F.coalesce(F.col(_S), F.lit(False))
    # Two source rows for one target row is ambiguous; fail inside the plan rather than pick one.
    guard = F.when(
        matched & (F.col("_s_per_key") > 1),
        F.raise_error(F.lit("merge: several source rows match one target row")),
    ).otherwise(F.lit(True))
    return j, matched, guard


def _new_values(target_cols, key, shared, matched_or_source):
    out = []
    for c in target_cols:
        if c == key:
            out.append(F.when(F.col(_T), F.col(key)).otherwise(F.col("_s_key")).alias(c))
        elif c in shared:
            out.append(F.when(matched_or_source, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c).alias(c))
    return out


def upsert(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Update matched target rows from the source and insert unmatched source rows.

    ``columns`` are the columns taken from the source (default: all non-key columns both sides share).
    Inserted rows carry null in target-only columns.
    """
    shared = [c for c in (columns or source.columns) if c != key and c in target.columns]
    j, matched, guard = _merge_join(target, source, key, shared, "full_outer")
    from_source = F.coalesce(F.col(_S), F.lit(False))
    return j.where(guard).select(*_new_values(target.columns, key, shared, from_source))


def update_only(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Overwrite shared columns of matched target rows; unmatched source rows are ignored."""
    shared = [c for c in (columns or source.columns) if c != key and c in target.columns]
    j, matched, guard = _merge_join(target, source, key, shared, "left_outer")
    return j.where(guard).select(*_new_values(target.columns, key, shared, matched))


def upsert_with_changes(
    target: DataFrame,
    source: DataFrame,
    key: str,
    version: int,
    feed_columns: Sequence[str],
    columns: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Upsert and also return the change rows of this commit.

    The merged rows are written to the shared work folder once; both results are read from there.

    Each inserted row gives one ``insert`` image; each updated target row gives an
    ``update_preimage`` (old values) and an ``update_postimage`` (new values), even when nothing
    changed.  Images come from the mutation itself, not from a keyed diff, since keys may repeat.
    """
    shared = [c for c in (columns or source.columns) if c != key and c in target.columns]
    j, matched, guard = _merge_join(target, source, key, shared, "full_outer")
    from_source = F.coalesce(F.col(_S), F.lit(False))
    path = work_dir(target.sparkSession, "merged")
    j.where(guard).write.parquet(path)
    checked = target.sparkSession.read.parquet(path)
    snapshot = checked.select(*_new_values(target.columns, key, shared, from_source))

    new_cols = dict(zip(target.columns, _new_values(target.columns, key, shared, from_source)))
    old_img = F.struct(*[F.col(c).alias(c) for c in feed_columns], F.lit("update_preimage").alias("_change_type"))
    new_img = F.struct(
        *[new_cols[c] for c in feed_columns],
        F.when(matched, F.lit("update_postimage")).otherwise(F.lit("insert")).alias("_change_type"),
    )
    images = F.filter(F.array(F.when(matched, old_img), new_img), lambda x: x.isNotNull())
    changes = (
        checked.where(from_source)
        .select(F.inline(images))
        .withColumn("_commit_version", F.lit(version).cast("bigint"))
    )
    return snapshot, changes


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE t SET c = v WHERE p`` as one projection; a null predicate leaves the row unchanged."""
    hit = F.coalesce(condition, F.lit(False))
    return df.select(
        *[(F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c))
          for c in df.columns]
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``: rows where p is true go; false or null stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))
