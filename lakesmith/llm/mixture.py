"""Mixing text sources to target weights, on built-in functions only.

Sources get token budgets by weight.  A budget of several times a source's size takes the whole source
that many times; what is left is drawn without replacement by Efraimidis-Spirakis sampling: documents
are ordered by an exponential key divided by their quality weight and taken until the budget is full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.llm.tables import written
from lakesmith.llm.words import WORD_PATTERN

SLICES = 4096


def count_words() -> Column:
    """Words of ``text``; null has none."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_epochs: int) -> DataFrame:
    """Target words per source: ``(source, source_size)`` in, one row per source.

    Sources in code-point order, null last, take the weights in turn and share the sum of all sizes.
    No target exceeds ``most_epochs`` times its source; the excess goes to the others by weight.
    """
    every = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn - 1) % len(weights) + 1))
    ranked = ranked.withColumn("cap", F.col("source_size") * most_epochs).withColumn(
        "full_at", F.col("cap") / F.col("weight")  # words per unit of weight that fill the source's cap
    )
    # With the sources that fill up first set to their caps, the rest share what remains.
    order = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    onward = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = ranked.withColumn("level", (F.sum("source_size").over(every) - before) / onward).withColumn(
        "level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(every)["level"]
    )
    return level.select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame,
    quality: Column | None = None,
    size: Column | None = None,
    weights: tuple[int, ...] = (1, 2, 3),
    most_epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How many words of every document a mix of the sources takes.

    Returns ``doc_id, source, size, source_size, target, epochs, taken``, a row per input row: ``epochs``
    is how often the document occurs in the mix and ``taken`` is ``epochs * size``.

    * ``quality`` is a column expression over ``docs``; null or not positive counts as 1.
    * ``size`` is one, too, for documents whose words are counted already; without it ``text`` is read.
    * A null text has size 0.  Null sources form a source of their own, the last in order.
    * Rows with equal ``doc_id`` have equal keys; their order is settled by size, so reruns agree.
    * Other columns are ignored; an empty table gives an empty result.

    No source is ordered as a whole: keys fall into 4,096 slices per source, slice totals find the one
    in which the budget runs out, and only that slice is sorted.
    """
    given = F.lit(1.0) if quality is None else quality.cast("double")
    uniform = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    sized = written(
        docs.select(
            "doc_id", "source", (count_words() if size is None else size).alias("size"),
            (-F.log(uniform) / F.when(given > 0, given).otherwise(1.0)).alias("key"),
        ).withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * SLICES)),
        "sizes",
    )
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_epochs)
    targets = targets.withColumn(
        "rounds", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("budget", F.col("target") - F.col("rounds") * F.col("source_size"))

    so_far = Window.partitionBy("source").orderBy("slice")
    edges = (
        slices.withColumn("end", F.sum("size").over(so_far)).alias("s")
        .join(targets.alias("t"), F.expr("s.source <=> t.source"))
        .where("end >= budget").groupBy("t.source", "source_size", "target", "rounds", "budget")
        .agg(F.min(F.struct("slice", (F.col("end") - F.col("size")).alias("before"))).alias("edge"))
    )
    rows = sized.alias("d").join(edges.alias("e"), F.expr("d.source <=> e.source")).select(
        "d.*", "source_size", "target", "rounds", "budget", "edge"
    )
    clear = rows.where("slice <> edge.slice").withColumn("chosen", F.col("slice") < F.col("edge.slice"))
    by_key = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    # A document is in if at least half of it fits: the total misses the budget by half a document at most.
    middle = F.col("edge.before") + F.sum("size").over(by_key) - F.col("size") / 2
    last = rows.where("slice = edge.slice").withColumn("chosen", middle <= F.col("budget"))
    # Without a budget beyond whole rounds, empty documents are not drawn either.
    epochs = F.col("rounds") + (F.col("chosen") & (F.col("budget") > 0)).cast("long")
    return clear.union(last).select(
        "doc_id", "source", "size", "source_size", "target", epochs.alias("epochs"), (epochs * F.col("size")).alias("taken")
    )
