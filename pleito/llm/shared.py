"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Settings under which tables are written: Spark deletes the shuffle files of a query once it has
#: ended, and hands long texts to Python in batches of a few megabytes.
_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}

#: Tables that ``save`` wrote in this process, with their folders.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder the session names in ``spark.checkpoint.dir``; one beside the warehouse if unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/_intermediate"


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it read back.

    Later steps then start from files that outlive any executor, and the plan
    up to here runs once, so its shuffle files go as soon as the table is
    written.  The result of a job may still read these files, so
    they stay until ``forget`` or the folder's own retention removes them.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    before = {key: spark.conf.get(key) for key in _SETTINGS}
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    saved = spark.read.schema(df.schema).parquet(path)
    _written[saved] = path
    return saved


def forget(saved: DataFrame) -> None:
    """Delete a table that ``save`` wrote in this process and that nothing reads any more."""
    path = _written.pop(saved, None)
    if path:
        context = saved.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def with_exact_id(documents: DataFrame) -> DataFrame:
    """``documents`` with ``doc_id`` made a struct of the id and the text's hash.

    An operator then tells apart different texts under one id, or under none.
    """
    return documents.withColumn("doc_id", F.struct("doc_id", F.xxhash64("text").alias("version")))


def only(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose exact id is in ``kept`` (doc_id)."""
    key = F.struct("doc_id", F.xxhash64("text").alias("version"))
    return documents.withColumn("_key", key).join(
        kept.select(F.col("doc_id").alias("_key")), "_key", "left_semi").select(*documents.columns)
