"""Sinks that replace written tables whole.

Tables that belong together are written to a new version folder below their destination.
Only when all of them are complete does one pointer file, created in a single step, make
that version the current one. So a run stopped anywhere leaves the earlier tables or all
new ones, and readers that go through :func:`current_version` never see a mixture.

Earlier versions stay in ``_versions``, so running queries can finish on them and nothing
that another run created is removed; operators purge them on their own schedule. All steps
go through the Hadoop file system of the path: local disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def default_destination(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's tables below the warehouse folder.

    On a cluster the executors don't see the warehouse folder that Spark makes up in the working
    directory when none is set. Tables then go below ``spark.checkpoint.dir``, which all share.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
    unset = base.removeprefix("file:").replace("//", "/").lstrip("/") in ("spark-warehouse", os.path.join(os.getcwd(), "spark-warehouse").lstrip("/"))
    if unset and (not context.master.startswith("local") or context.master.startswith("local-cluster")):
        base = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
        if not base:
            raise ValueError("set spark.sql.warehouse.dir or spark.checkpoint.dir to a shared folder, or name a destination")
    return "/".join([base.rstrip("/"), "carelens", *parts])


def current_version(spark: SparkSession, dest: str) -> str:
    """The folder that holds the current version of what was written to ``dest``; ``dest`` itself if it has no versions."""
    dest = dest.rstrip("/")
    names = _pointers(spark, dest)
    return f"{dest}/_versions/{max(names).split('-')[1]}" if names else dest


def table_path(spark: SparkSession, dest: str) -> str:
    """Where a table written by :func:`replace_table` can be read; ``dest`` itself for any other table."""
    current = current_version(spark, dest)
    return f"{current}/data" if current != dest.rstrip("/") else current


def _pointers(spark: SparkSession, dest: str) -> list[str]:
    fs, folder = _fs(spark, f"{dest}/_current")
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def publish(spark: SparkSession, dest: str, token: str) -> None:
    """Make the version ``token`` of ``dest`` the current one. Pointers are numbered, and the latest counts."""
    while True:
        number = max((int(n.split("-")[0]) for n in _pointers(spark, dest)), default=0) + 1
        fs, pointer = _fs(spark, f"{dest}/_current/{number:012d}-{token}")
        if fs.createNewFile(pointer):
            return


def replace_tables(tables: dict[str, DataFrame], dest: str, fmt: str = "parquet", header: bool = True) -> dict[str, str]:
    """Write tables below ``dest`` so that together they replace the earlier ones; returns where each can be read."""
    dest, token = dest.rstrip("/"), uuid.uuid4().hex
    paths = {name: f"{dest}/_versions/{token}/{name}" for name in tables}
    for name, df in tables.items():
        writer = df.write.mode("errorifexists").format(fmt)
        (writer.option("header", header).option("escape", '"') if fmt == "csv" else writer).save(paths[name])
    publish(next(iter(tables.values())).sparkSession, dest, token)
    return paths


def replace_table(df: DataFrame, dest: str, fmt: str = "parquet", header: bool = True) -> str:
    """Write one table so that it replaces any earlier one at ``dest``; returns where it can be read."""
    return replace_tables({"data": df}, dest, fmt, header)["data"]


def oldest_file(spark: SparkSession, pattern: str) -> str:
    """Path, size and time of the oldest file that a path or pattern holds, to tell whether a source has been replaced."""
    fs, root = _fs(spark, pattern)
    found = []
    for top in fs.globStatus(root) or []:
        files = fs.listFiles(top.getPath(), True)
        while files.hasNext():
            status = files.next()
            found.append((status.getModificationTime(), status.getPath().toString(), status.getLen()))
    return str(min(found, default=""))


def files_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files below a path, to notice changed input."""
    fs, root = _fs(spark, path)
    files, found = fs.listFiles(root, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (used to record finished steps of a run)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
