"""Reading the corpus and keeping intermediate tables where all executors reach them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.session import checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A new folder for one run below the shared checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir() or checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """Write a result to the shared folder and read it back.

    Later steps then start from files that survive the loss of an executor,
    and what is read several times is computed once.
    """
    spark = df.sparkSession
    path = shared_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(modulus: int, remainder: int):
    """Whether a document belongs to the part that learners never see labels of."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))
