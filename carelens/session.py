"""Session settings the library relies on.

All calendar arithmetic is done in UTC, adaptive execution re-plans joins and
shuffle sizes at run time, and skewed joins are split by adaptive execution.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "carelens") -> SparkSession:
    """A session with the recommended settings, for local runs and tests.

    On a cluster, pass the same settings through spark-submit instead and size
    ``spark.sql.shuffle.partitions`` to the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g").config("spark.ui.showConsoleProgress", "false")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Calendar parts (year, month, hour, weekday) are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor can reach.
    Only when the setting is absent (local runs and tests) is a fresh local folder
    created and registered.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="carelens-ckpt-")
    sc.setCheckpointDir(configured)
    return configured
