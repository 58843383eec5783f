"""Small files and listings in any file system that Spark can reach."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession


def _open(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _open(spark, path)
    return fs.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, where = _open(spark, path)
    return fs.exists(where) and fs.getFileStatus(where).isDirectory()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    fs, where = _open(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(where)] if fs.exists(where) else []


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small file's text, or None if there is no such file."""
    fs, where = _open(spark, path)
    if not fs.exists(where):
        return None
    stream = fs.open(where)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, where = _open(spark, path)
    out = fs.create(where, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def input_files(*frames: DataFrame) -> dict[str, list[int]]:
    """Size and time of the last change of every file that the frames read."""
    spark, found = frames[0].sparkSession, {}
    wanted = {f for df in frames for f in df.inputFiles()}
    for folder in {f.rpartition("/")[0] for f in wanted}:
        fs, where = _open(spark, folder.replace("%20", " "))
        for status in fs.listStatus(where):
            found[f"{folder}/{status.getPath().getName()}"] = [status.getLen(), status.getModificationTime()]
    return {f: found.get(f, [-1, -1]) for f in sorted(wanted)}


def fingerprint(*frames: DataFrame, extra: str = "") -> str | None:
    """A digest of the frames' input files, which changes with any of them. None if
    one of the frames reads no files, as its rows can't be told from others."""
    if not all(df.inputFiles() for df in frames):
        return None
    return hashlib.sha1(json.dumps([input_files(*frames), extra]).encode("utf-8")).hexdigest()
