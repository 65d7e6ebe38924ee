"""Binary files in the cluster's shared folder, written and read by tasks.

Paths are URIs as Spark names them (``file:``, ``hdfs:``, ``s3:`` and so on).  Every attempt of a task
writes files of its own; only those in the returned listing count, so a repeated or lost attempt
leaves unused files but never half-written ones in a result.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, suffix: str):
    """Open a new, uniquely named file in ``folder`` for writing; yields the stream and its URI."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = _located(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        yield out, uri


@contextmanager
def open_file(uri: str):
    system, path = _located(uri)
    with system.open_input_stream(path, compression=None) as source:
        yield source
