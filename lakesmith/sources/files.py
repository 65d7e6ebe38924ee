"""File-system metadata through Hadoop's FileSystem API (works for local, HDFS and object stores).

Only listings and sizes travel to the driver here, never table rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    size: int
    modified_ms: int


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def data_files(spark: SparkSession, root: str) -> list[FileInfo]:
    """Data files under ``root`` recursively, skipping hidden and metadata names (``_x``, ``.x``)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out, folders_left = [], [p]
    while folders_left:
        # Unlike a recursive listing, this one asks for no owner or permission, which costs a process per local file.
        for st in fs.listStatus(folders_left.pop()):
            path = st.getPath()
            name = path.getName()
            if name.startswith(("_", ".")) and "=" not in name:
                continue
            if st.isDirectory():
                folders_left.append(path)
            else:
                out.append(FileInfo(path.toString(), st.getLen(), st.getModificationTime()))
    return out


def plain_path(spark: SparkSession, path: str) -> str:
    """``path`` as an absolute path without scheme and host."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toUri().getPath().rstrip("/")


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies on a disk of this machine, or one mounted there."""
    fs, _ = _fs(spark, path)
    return fs.getUri().getScheme() == "file"


def folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly under ``root``."""
    fs, p = _fs(spark, root)
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()] if fs.exists(p) else []


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a schema, a marker or a state record) to shared storage."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete(spark: SparkSession, path: str) -> None:
    """Remove a file or folder; callers only pass paths they created themselves in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    d = spark._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))
