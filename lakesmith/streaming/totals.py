"""Running totals of a stream, stored between runs.

Sums can be added in any order, so every micro-batch only stores its own sums, under its batch id: a replayed
batch replaces them instead of counting twice.  At the end of a run they are folded into one table of totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.sources import files
from lakesmith.streaming.ingest import foreach_batch_stream


class RunningTotals:
    """Sums per key over everything that a stream has delivered, under the folder ``root``.

    ``keys`` is the DDL of the key columns, null keys being equal; ``sums`` maps each total to the SQL
    expression, a whole number, that is summed over the stream's rows.
    """

    def __init__(self, spark: SparkSession, root: str, keys: str, sums: Mapping[str, str]) -> None:
        self.spark, self.root, self.sums = spark, root.rstrip("/"), dict(sums)
        self.schema = f"{keys}, " + ", ".join(f"{name} bigint" for name in sums)
        self.keys: Sequence[str] = spark.createDataFrame([], keys).columns
        self._added: list[str] = []

    def _numbers(self, folder: str) -> list[int]:
        return sorted(int(name.partition("=")[2]) for name in files.folders(self.spark, f"{self.root}/{folder}") if "=" in name)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store the sums of one micro-batch."""
        path = f"{self.root}/added/batch={batch_id}"
        sums = batch.groupBy(*self.keys).agg(*(F.expr(f"sum({value})").alias(name) for name, value in self.sums.items()))
        sums.write.mode("overwrite").parquet(path)
        self._added.append(path)

    def fold(self) -> None:
        """Make one table of all totals once the stream has committed its batches."""
        if self._added:
            self.read().write.mode("overwrite").parquet(f"{self.root}/folded/upto={self._numbers('added')[-1]}")
            for path in self._added:  # written by this object and now part of the totals
                files.delete(self.spark, path)
            self._added = []

    def run(self, stream: DataFrame, trigger: str = "availableNow") -> None:
        """Add what the stream has not delivered yet, and fold it in; without news nothing is written."""
        foreach_batch_stream(stream, self.add, f"{self.root}/checkpoint", trigger)
        self.fold()

    def read(self) -> DataFrame:
        """The totals per key; keys whose totals are all 0 are kept."""
        folded = self._numbers("folded")
        upto = folded[-1] if folded else -1
        parts = [f"{self.root}/folded/upto={upto}"] if folded else []
        parts += [f"{self.root}/added/batch={n}" for n in self._numbers("added") if n > upto]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self.schema).parquet(*parts)
        return stored.groupBy(*self.keys).agg(*(F.sum(name).alias(name) for name in self.sums))
