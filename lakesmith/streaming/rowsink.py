"""A per-row sink that runs on the executors.

For each partition of each epoch the writer is opened, fed the partition's rows and closed; the
rows go to one Parquet file named by epoch and partition, written with Arrow in bounded chunks (no
partition is held in memory whole).  A replayed epoch rewrites the same file names, so it replaces
its own output.
"""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_ROWS = 10_000


def _filesystem(root: str):
    if root.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
    if "://" not in root:
        return pafs.LocalFileSystem(), root
    return pafs.FileSystem.from_uri(root)


class PartitionFileWriter:
    """``writeStream.foreach`` writer: one file per (epoch, partition) under ``root``."""

    def __init__(self, root: str, schema: StructType):
        self.root = root.rstrip("/")
        self.schema_json = schema.json()

    def open(self, partition_id: int, epoch_id: int) -> bool:
        schema = StructType.fromJson(json.loads(self.schema_json))
        self.names = schema.fieldNames()
        self.arrow_schema = to_arrow_schema(schema)
        fs, base = _filesystem(self.root)
        folder = f"{base}/epoch={epoch_id}"
        try:
            fs.create_dir(folder, recursive=True)
        except FileExistsError:
            pass  # another partition of the epoch created it first
        self.fs, self.path = fs, f"{folder}/part-{partition_id:05d}.parquet"
        # A per-attempt temporary name: two attempts of one partition never write the same file.
        self.tmp = f"{folder}/.part-{partition_id:05d}-{uuid.uuid4().hex}.inprogress"
        self.sink = fs.open_output_stream(self.tmp)
        self.writer = pq.ParquetWriter(self.sink, self.arrow_schema)
        self.buffer: list[tuple] = []
        return True

    def _flush(self) -> None:
        if self.buffer:
            cols = list(zip(*self.buffer))
            table = pa.Table.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(cols, self.arrow_schema)], schema=self.arrow_schema
            )
            self.writer.write_table(table)
            self.buffer = []

    def process(self, row) -> None:
        self.buffer.append(tuple(row[n] for n in self.names))
        if len(self.buffer) >= CHUNK_ROWS:
            self._flush()

    def close(self, error) -> None:
        """Publish the file atomically on success; on failure (which Spark reports itself) drop it."""
        try:
            if error is None:
                self._flush()
        finally:
            self.writer.close()
            self.sink.close()
        if error is None:
            self.fs.move(self.tmp, self.path)
        else:
            self.fs.delete_file(self.tmp)
