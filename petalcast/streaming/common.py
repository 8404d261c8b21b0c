"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.sinks import store

#: Micro-batches after which the decisions so far are summed up in one table.
BATCHES_PER_SUMMARY = 100


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_filter: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``folder`` (optionally only files matching ``file_filter``)."""
    reader = spark.readStream.schema(schema)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Input table ``name`` as a stream, whether it is one file or a folder of part files."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if store.is_folder(spark, path):
        return read_stream(spark, path, schema)
    return read_stream(spark, tables_dir, schema, file_filter=f"{name}.parquet")


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``.

    The query name gets a unique suffix, so two runs of the same job can share a session.
    """
    query = (stream.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}").foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_continuously(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str,
                     every: str = "5 minutes"):
    """Start the stream with a processing-time trigger and return the running query."""
    return (stream.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}").foreachBatch(handler)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())


def write_batch_raw(batch: DataFrame, root: str, batch_id: int, key: str) -> None:
    """Raw rows of one micro-batch under ``raw/<key>=<value>/batch_id=<id>``.

    Only the (key, batch) partitions of this batch are replaced, so a replay of the same batch id
    rewrites exactly its own folders and restarts neither lose nor duplicate rows.
    """
    rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(key, "batch_id").parquet(f"{root}/raw"))


def touched_keys(batch: DataFrame, key: str) -> list:
    """Distinct keys of one micro-batch (bounded by the batch, never by the history)."""
    return [r[0] for r in batch.select(key).distinct().collect()]


def read_raw(spark: SparkSession, root: str, schema: T.StructType, key: str, values: list) -> DataFrame:
    """All raw rows seen so far for the given keys, typed by the source schema.

    Only the folders of those keys are listed, so the cost of a batch does not grow with the
    stream's history.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    # Spark stores a NULL partition value under its default partition name
    paths = [f"{root}/raw/{key}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values]
    if not paths:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(full).option("basePath", f"{root}/raw").parquet(*paths)
    return df.select(*schema.fieldNames())


def write_decisions(decisions: DataFrame, root: str, batch_id: int, keys: list[str]) -> None:
    """Decisions of one micro-batch; a replay rewrites the same folder.

    Every ``BATCHES_PER_SUMMARY`` batches, the latest decision of each key goes to one table, so that
    readers open few folders however long the stream has run.
    """
    decisions.write.mode("overwrite").parquet(f"{root}/decisions/batch_id={batch_id}")
    if (batch_id + 1) % BATCHES_PER_SUMMARY == 0:
        latest = latest_decisions(decisions.sparkSession, root, keys, before=batch_id)
        store.write_version(latest, f"{root}/decision_summaries", version=batch_id)


def latest_decisions(spark: SparkSession, root: str, keys: list[str], before: int | None = None, below: int | None = None) -> DataFrame:
    """Per key, the decision of the latest batch that touched it: from the newest summary (the newest
    ``before`` a batch, if given) and the batches since.

    With ``below`` a batch, only earlier batches count, so a batch that is repeated after a restart finds what
    it found the first time.
    """
    folder = f"{root}/decisions"
    summaries = [v for v in store.list_versions(spark, f"{root}/decision_summaries") if before is None or v < before]
    if summaries:
        since = [f"{folder}/batch_id={b}" for b in range(summaries[-1] + 1, summaries[-1] + 1 + BATCHES_PER_SUMMARY)]
        since = [path for path in since if store.exists(spark, path)]
        d = spark.read.parquet(store.version_path(f"{root}/decision_summaries", summaries[-1]))
        if since:
            d = d.unionByName(spark.read.option("basePath", folder).parquet(*since))
    else:
        d = spark.read.option("basePath", folder).parquet(f"{folder}/batch_id=*")
    if below is not None:
        d = d.where(F.col("batch_id") < below)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return d.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
