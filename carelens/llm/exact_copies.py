"""Exact deduplication of documents as a stateful stream.

The stream keeps one state entry per content digest in the disk-backed RocksDB
store and never expires it, so a copy is found however late it arrives. An entry
holds the identifier of the copy to keep, its content locator (file and row) and
the number of copies. Rows are reduced to one per digest and task before they reach
the state, so a text with very many copies loads no single task.

Every hit is then checked byte by byte against the text at the locator. Documents
whose digests agree but whose texts don't are grouped by their texts instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from carelens.llm.frames import read_table, saved, shared_folder

# State on disk; without reserved space, as a small part of the state would reserve more than it fills.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
COPIES_PER_SALT = 1000
LOCATOR = ["_in_file", "_at_row"]


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def keep_latest(arrivals: DataFrame, folder: str) -> DataFrame:
    """Run the stream ``arrivals`` (``doc_id``, ``digest``, ``_in_file``, ``_at_row``) to its end.

    Returns one row per digest: ``digest``, ``keep`` (the largest doc_id with its
    locator) and ``group_size``. Progress and state stay in ``folder``; a stream that
    is started there again goes on where it stopped.
    """
    spark = arrivals.sparkSession
    entries = arrivals.groupBy("digest").agg(F.max(F.struct("doc_id", *LOCATOR)).alias("keep"), F.count("*").alias("group_size"))
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = (
            entries.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True)
            .foreachBatch(lambda batch, number: batch.withColumn("arrived", F.lit(number)).write.mode("overwrite").parquet(f"{folder}/entries/batch={number}"))
            .start()
        )
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()
    schema = entries.schema.add("arrived", "long")
    changes = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{folder}/entries")
    return changes.groupBy("digest").agg(F.max_by("keep", "arrived").alias("keep"), F.max("group_size").alias("group_size"))


def with_locator(docs: DataFrame) -> DataFrame:
    """Add the file and row that each document is read from; a frame that isn't read from files is written to some first."""
    place = [F.col("_metadata.file_path").alias(LOCATOR[0]), F.col("_metadata.row_index").alias(LOCATOR[1])]
    try:
        return docs.select("*", *place)
    except AnalysisException:
        return saved(docs).select("*", *place)


def assign_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000) -> DataFrame:
    """One row per document: ``doc_id``, ``_in_file``, ``_at_row``, ``keep`` (struct of the same three) and ``group_size``.

    Texts are equal when their bytes are; null counts as empty. Of equal texts the
    row with the largest doc_id stays; of rows that repeat it, the last one. ``docs``
    needs the columns ``doc_id``, ``text``, ``_in_file`` and ``_at_row``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *LOCATOR).withColumn("digest", digest(F.col("text")))
    folder = shared_folder(spark)
    texts.drop("text").write.parquet(f"{folder}/arrivals")
    arrived = spark.read.parquet(f"{folder}/arrivals")
    stream = spark.readStream.schema(arrived.schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/arrivals")
    groups = saved(keep_latest(stream, folder))

    # Full bytes of each hit against those at the locator; copies of one text are spread over salts.
    copies = saved(texts.join(groups.where("group_size > 1"), "digest"))
    is_kept = F.struct("doc_id", *LOCATOR) == F.col("keep")
    salts = F.ceil(F.col("group_size") / COPIES_PER_SALT).cast("int")
    kept = copies.where(is_kept).select("digest", F.explode(F.sequence(F.lit(1), salts)).alias("salt"), F.col("text").alias("kept_text"))
    hits = copies.where(~is_kept).withColumn("salt", F.pmod(F.xxhash64(*LOCATOR), salts).cast("int") + 1)
    clashes = saved(hits.join(kept, ["digest", "salt"]).where("text <> kept_text").select("digest").distinct())

    assigned = arrived.join(groups, "digest", "left").select("doc_id", *LOCATOR, "digest", "keep", "group_size")
    if clashes.limit(1).count():
        mixed = texts.join(clashes, "digest", "left_semi")
        by_text = mixed.groupBy("text").agg(F.max(F.struct("doc_id", *LOCATOR)).alias("keep"), F.count("*").alias("group_size"))
        assigned = assigned.join(clashes, "digest", "left_anti").unionByName(mixed.join(by_text, "text").select(*assigned.columns))
    return assigned


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the one that stays in its place: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    found = assign_copies(with_locator(read_table(spark, sf_dir, "documents")))
    return found.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.struct("doc_id", *LOCATOR) == F.col("keep")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    columns = docs.columns
    located = with_locator(docs.select(*columns))
    extra = assign_copies(located).where(F.struct("doc_id", *LOCATOR) != F.col("keep")).select(*LOCATOR)
    return located.join(extra, LOCATOR, "left_anti").select(*columns)
