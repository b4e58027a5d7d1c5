"""Exactly-once outputs for Structured Streaming ``foreachBatch`` sinks.

Each micro-batch writes its outputs to new attempt folders and then creates one
marker file ``_commits/<batch id>``. The marker names every folder that now makes up
each output, so readers open only the newest one. A batch that is replayed after a
failure (Spark replays the last uncommitted batch with the same id and the same input)
first checks its marker: if present the batch is skipped, otherwise it is recomputed
from the committed state, which excludes anything the failed attempt wrote.

An output that has gathered ``MOST_FOLDERS`` folders is rewritten as one. Nothing is ever
deleted; folders that no marker names any more stay until an operator purges them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelens.sources.writers import read_marker, write_marker

MOST_FOLDERS = 50


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, most_folders: int = MOST_FOLDERS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.most_folders = most_folders
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _marker(self, batch_id: int):
        return self._Path(f"{self.root}/_commits/{batch_id:012d}")

    def committed(self, batch_id: int) -> bool:
        return bool(self._fs.exists(self._marker(batch_id)))

    def commit(self, batch_id: int, outputs: dict[str, DataFrame], replace: tuple[str, ...] = (), merge=lambda df: df) -> None:
        """Write every output of the batch, then publish them with one marker.

        An output adds to the earlier ones of its name, or takes their place if ``replace`` names it.
        ``merge`` is applied when the folders of an output are rewritten as one."""
        token = uuid.uuid4().hex[:12]
        live = self._live()
        for name, df in outputs.items():
            before = [] if name in replace else live.get(name, [])
            if len(before) >= self.most_folders:
                df, before = merge(self.spark.read.schema(df.schema).parquet(*before).unionByName(df)), []
            path = f"{self.root}/{name}/{batch_id:012d}-{token}"
            df.write.mode("errorifexists").parquet(path)
            live[name] = [*before, path]
        self._fs.mkdirs(self._Path(f"{self.root}/_commits"))
        # Written under another name first, so that a marker is either whole or absent.
        draft = f"{self.root}/_drafts/{batch_id:012d}-{token}"
        write_marker(self.spark, draft, json.dumps(live))
        if not self._fs.rename(self._Path(draft), self._marker(batch_id)):
            raise OSError(f"could not commit batch {batch_id}")

    def _live(self) -> dict[str, list[str]]:
        """The folders that make up each output after the latest committed batch."""
        commits = self._Path(f"{self.root}/_commits")
        markers = [s.getPath().toString() for s in self._fs.listStatus(commits)] if self._fs.exists(commits) else []
        return json.loads(read_marker(self.spark, max(markers))) if markers else {}

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """One output as of the latest committed batch."""
        paths = self._live().get(name)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
