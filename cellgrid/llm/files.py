"""Files that tasks write to and read from a folder all executors share."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellgrid.llm.common import stored

# Schemes of Hadoop file systems and what the same store is called here.
SCHEMES = {"s3a": "s3", "s3n": "s3", "s3": "s3", "gs": "gs", "hdfs": "hdfs", "viewfs": "viewfs", "abfs": "abfs", "abfss": "abfss", "file": "file"}


def _uri(path: str) -> str:
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return path
    if scheme == "dbfs":  # mounted on every node
        return "/dbfs/" + rest.lstrip("/")
    if scheme == "file":  # with one slash or three
        return "file:///" + rest.lstrip("/")
    if scheme not in SCHEMES:
        raise ValueError(f"tasks cannot open files on {scheme}: ({path}); set spark.checkpoint.dir to a folder on one of {sorted(SCHEMES)}")
    return f"{SCHEMES[scheme]}:{rest}"


def reachable(path: str) -> str:
    """``path`` if tasks can open files there. Raises on the driver, before any work is done."""
    fs.FileSystem.from_uri(_uri(path))
    return path


@contextmanager
def new_file(path: str):
    """A binary stream whose bytes appear at ``path`` only once all are written.

    A task that is run again, or twice at a time, replaces the file by an equal one.
    """
    store, name = fs.FileSystem.from_uri(_uri(path))
    store.create_dir(name.rpartition("/")[0], recursive=True)
    draft = f"{name}.{uuid.uuid4().hex}.draft"
    with store.open_output_stream(draft, compression=None) as out:
        yield out
    store.move(draft, name)


def open_file(path: str):
    """The file for random access; a local one is mapped into memory, not copied."""
    store, name = fs.FileSystem.from_uri(_uri(path))
    if isinstance(store, fs.LocalFileSystem):
        import pyarrow as pa
        return pa.memory_map(name)
    return store.open_input_file(name)


def written(manifest: DataFrame, count: str) -> DataFrame:
    """Runs the tasks behind ``manifest`` (a row per file: ``part``, ``path``, counts) and returns it.

    Adds ``before``, the sum of ``count`` over the files before each. A row
    per file passes the window, never the files' contents. Every file has a
    partition of its own, so that they are read in parallel.
    """
    rows = stored(manifest, "manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbered = rows.withColumn("before", F.coalesce(F.sum(count).over(before), F.lit(0)))
    return numbered.repartitionByRange(max(1, rows.count()), "part")
