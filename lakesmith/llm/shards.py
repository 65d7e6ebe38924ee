"""Sharding by extendible hashing: shards of bounded size without counting shards in advance.

A directory indexes shards by the leading bits of a hash.  All rows start in one bucket; a bucket above
the byte limit splits on its next bit, and only such buckets do, until every shard fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.llm.tables import written

STEP = 12  # bits looked at in one pass over the buckets that are still too large
BITS = 60
LOOKUP_SHARDS = 200_000  # up to this many shards, tasks look them up in a copy of the directory


def _prefix(bits) -> F.Column:
    """The leading ``bits`` of the 60-bit hash, as text: readable, and a prefix of all shards it split into."""
    return F.substring(F.lpad(F.bin(F.col("hash")), BITS, "0"), F.lit(1), bits)


def assign_shards(docs: DataFrame, limit_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every row to a shard of at most ``limit_bytes`` of UTF-8 text.

    Returns ``docs`` with ``shard`` (the hash prefix that the directory holds for it, empty if a single
    shard suffices), ``n_bytes`` and ``shard_bytes``; columns of these names are replaced.

    * A null text has no bytes.  Rows are hashed by key and text, so a null or repeated key spreads too.
    * Rows equal in both cannot be told apart by any bit: if they, or one row, exceed the limit alone,
      they stay together and ``shard_bytes`` shows it.
    * An empty table has no shards.
    """
    rows = docs.drop("shard", "n_bytes", "shard_bytes").withColumns({
        "hash": F.shiftrightunsigned(F.xxhash64(key, text), 64 - BITS),
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
    })
    sizes = written(rows.groupBy("hash").agg(F.sum("n_bytes").alias("size")), "sizes")
    directory, open_sizes = None, sizes.withColumn("from", F.lit(""))
    for done in range(0, BITS, STEP):
        # Sizes of every prefix up to twelve bits longer, from the sums of the longest.
        deepest = open_sizes.groupBy("from", _prefix(F.lit(done + STEP)).alias("p")).agg(F.sum("size").alias("size"))
        depth = F.explode(F.sequence(F.lit(done), F.lit(done + STEP)))
        buckets = deepest.withColumn("depth", depth).groupBy(
            F.expr("substring(p, 1, depth)").alias("shard"), "depth").agg(F.sum("size").alias("shard_bytes"))
        parents = buckets.where(F.col("shard_bytes") > limit_bytes).select(
            F.col("shard").alias("parent"), (F.col("depth") + 1).alias("depth"))
        # A bucket is a shard if it fits and the bucket it split from did not.
        fits = buckets.where((F.col("shard_bytes") <= limit_bytes) | ((F.col("depth") == BITS)))
        new = fits.join(parents, (fits["depth"] == parents["depth"]) & F.expr("substring(shard, 1, length(shard) - 1) = parent"), "left_semi")
        if not done:
            new = new.union(fits.where("depth = 0"))
        new = written(new.select("shard", "shard_bytes"), "directory")
        directory = new if directory is None else directory.union(new)
        large = written(
            buckets.where((F.col("depth") == done + STEP) & (F.col("shard_bytes") > limit_bytes)).select(F.col("shard").alias("p")), "large")
        if done + STEP == BITS or large.isEmpty():
            break
        open_sizes = open_sizes.withColumn("p", _prefix(F.lit(done + STEP))).join(large, "p", "left_semi").drop("p")
    # The directory knows each shard by its bits; a row looks up every length that occurs.
    lengths = [r[0] for r in directory.select(F.length("shard")).distinct().collect()]
    if not lengths:
        return rows.drop("hash").withColumns({"shard": F.lit(None).cast("string"), "shard_bytes": F.lit(None).cast("long")})
    lengths = F.explode(F.array(*(F.lit(n) for n in sorted(lengths))))
    if directory.count() <= LOOKUP_SHARDS:
        found = rows.withColumn("_n", lengths).withColumn("shard", _prefix(F.col("_n")))
        return found.join(F.broadcast(directory), "shard").drop("hash", "_n")
    by_hash = sizes.select("hash", lengths.alias("n")).select("hash", _prefix(F.col("n")).alias("shard")).join(directory, "shard")
    return rows.join(by_hash, "hash").drop("hash")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write assigned rows to ``path/shard=<bits>/``, one file per shard."""
    name = F.concat(F.lit("b"), "shard")  # the only shard of a small table has no bits
    sharded.withColumn("shard", name).repartition("shard").write.partitionBy("shard").parquet(path)
