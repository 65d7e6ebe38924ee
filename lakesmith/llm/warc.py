"""Web archives (WARC) written from pages and read back in bounded pieces.

Payloads travel as rows of a record and a piece number.  Writer and reader handle one piece at a time
and carry the running digest, so no task ever holds a whole oversized record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.llm.shared_files import new_file, open_file
from lakesmith.llm.tables import written
from lakesmith.session import qualified, work_dir

PIECE_BYTES = 1 << 20
FILE_BYTES = 1 << 30
_ID = "urn:page:"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _record_head(row: dict) -> bytes:
    """WARC and HTTP headers of a page's record."""
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # pages carry no time of capture
        "WARC-Target-URI": "".join((row["url"] or "about:blank").split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode(),
        "X-Page": None if row["page_id"] is None else f"{_ID}{row['page_id']}",
        "X-Refers-To-Page": f"{_ID}{row['refers_to']}" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(_HTTP) + (0 if revisit else row["bytes"]),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode() + b"\r\n" + _HTTP


def write_warc(pages: DataFrame) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) and list the files as ``file``.

    Of rows with equal payloads the one with the largest ``page_id`` is stored as a response; the others
    become revisits that refer to it.  Every record is a gzip member of its own, as archives use.

    * A null html is an empty payload; a null url is written as ``about:blank``.
    * A row without ``page_id`` is always a response; so is each row that repeats the largest ``page_id``.
    * Other columns are ignored; an empty table gives no file.
    """
    folder = qualified(pages.sparkSession, work_dir(pages.sparkSession, "warc"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    known = rows.select("page_id", "sha1")
    latest = known.groupBy("sha1").agg(F.max("page_id").alias("refers_to"))
    revisits = known.join(latest, "sha1").where("page_id <> refers_to").distinct()
    pieces = F.transform(
        F.sequence(F.lit(0), F.when(F.col("refers_to").isNull(), F.greatest(F.col("bytes") - 1, F.lit(0))).otherwise(0),
                   F.lit(PIECE_BYTES)),
        lambda at: F.when(F.col("refers_to").isNull(), F.substring("payload", at + 1, F.lit(PIECE_BYTES))),
    )
    records = (
        rows.join(revisits, ["page_id", "sha1"], "left").withColumn("bytes", F.octet_length("payload"))
        .select("page_id", "url", "sha1", "refers_to", "bytes", F.posexplode(pieces).alias("piece", "data"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in range(0, len(batch), 64) for row in batch.slice(part, 64).to_pylist())
        row = next(rows, None)
        while row is not None:
            with new_file(folder, ".warc.gz") as (out, uri):
                while row is not None and (row["piece"] or out.tell() < FILE_BYTES):
                    if row["piece"] == 0:
                        member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0)
                        member.write(_record_head(row))
                    member.write(row["data"] or b"")
                    row = next(rows, None)
                    if row is None or row["piece"] == 0:
                        member.write(b"\r\n\r\n")
                        member.close()
            yield pa.RecordBatch.from_pydict({"file": [uri]})

    return written(records.mapInArrow(run, "file string"), "warc-listing")


def _head(source) -> dict[str, str]:
    fields = {}
    while line := source.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_warc(files: DataFrame, with_data: bool = True) -> DataFrame:
    """Read listed archives as a table of pieces.

    Returns ``page_id, url, record_type, refers_to, header_digest, piece, last, data, bytes_so_far,
    digest_so_far``: for each record its pieces in order, each with the size and the base32 SHA-1 of the
    payload up to its end.  On the ``last`` piece these are the values of the whole payload.  A revisit
    has one empty piece.  ``with_data=False`` leaves ``data`` null for jobs that need the digests only.
    """
    schema = """page_id long, url string, record_type string, refers_to long, header_digest string,
        piece long, last boolean, data binary, bytes_so_far long, digest_so_far string"""
    names = [x.split()[0] for x in schema.split(",")]
    number = lambda x: int(x.removeprefix(_ID)) if x else None

    def records(uri: str) -> Iterator[tuple]:
        with open_file(uri) as raw, gzip.GzipFile(fileobj=raw) as source:
            while line := source.readline():
                if not line.strip():
                    continue
                head = _head(source)
                left = int(head["content-length"])
                while (line := source.readline()).strip():  # the HTTP headers are no part of the payload
                    left -= len(line)
                left -= len(line)
                digest, size, piece = hashlib.sha1(), 0, 0
                while True:
                    data = source.read(min(left, PIECE_BYTES))
                    left, size = left - len(data), size + len(data)
                    digest.update(data)
                    if left and not data:
                        raise EOFError(f"{uri} ends within a record")
                    yield (
                        number(head.get("x-page")), head["warc-target-uri"], head["warc-type"],
                        number(head.get("x-refers-to-page")), head["warc-payload-digest"].removeprefix("sha1:"), piece,
                        not left, data if with_data else None, size, base64.b32encode(digest.digest()).decode(),
                    )
                    piece += 1
                    if not left:
                        break

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.binary(),
                 pa.int64(), pa.string()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        for batch in batches:
            for uri in batch["file"].to_pylist():
                rows, held = [], 0
                for row in records(uri):
                    rows.append(row)
                    held += 200 + len(row[7] or b"")
                    if held > 8 * PIECE_BYTES:
                        yield pack(rows)
                        rows, held = [], 0
                if rows:
                    yield pack(rows)

    return files.repartition(max(1, files.count()), "file").mapInArrow(run, schema)
