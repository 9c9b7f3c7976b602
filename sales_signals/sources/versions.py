"""Tables that are replaced while others read them.

Each version of a table has a folder of its own, and a small file names the
current one. A new version is written beside the old and becomes current in one
step, by renaming a finished file over that one. So readers find either the
whole old or the whole new table, a failed write changes nothing, and a query
that already reads the old version runs to its end. Old versions stay on disk;
remove them once nothing reads them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

POINTER = "current.json"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file context and path object for ``path``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    place = hadoop.Path(path)
    return hadoop.FileContext.getFileContext(place.toUri(), spark.sparkContext._jsc.hadoopConfiguration()), place


def current(spark: SparkSession, folder: str) -> dict | None:
    """What ``publish`` noted about the table's current version, its ``path``
    among it; None if there is none."""
    files, pointer = _file_system(spark, f"{folder}/{POINTER}")
    if not files.util().exists(pointer):
        return None
    stream = files.open(pointer)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish(spark: SparkSession, folder: str, write: Callable[[str], object], **about: str) -> str:
    """Let ``write(path)`` write a new version, then make it current, and
    return its path. ``about`` is kept with it."""
    path = f"{folder}/version-{uuid.uuid4().hex}"
    write(path)
    note(spark, folder, path=path, **about)
    return path


def note(spark: SparkSession, folder: str, **about: str) -> None:
    """Replace what ``current`` tells of ``folder``, in one step."""
    files, pointer = _file_system(spark, f"{folder}/{POINTER}")
    _, draft = _file_system(spark, f"{folder}/.{uuid.uuid4().hex}.json")
    stream = draft.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(draft, False)
    stream.write(bytearray(json.dumps(about).encode()))
    stream.close()
    rename = getattr(spark.sparkContext._jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files.rename(draft, pointer, options)
