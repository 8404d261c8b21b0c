"""Session-level helpers: where written state lives and how input tables are read."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "petalcast.store.dir"
CATALOG = "catalog:"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  Only a local
    session without one gets a fresh temporary folder; on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="petalcast-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running petalcast jobs")


def store_root(spark: SparkSession) -> str:
    """Root folder for landed tables, state versions and marts.

    ``petalcast.store.dir`` when set, else a folder beside the checkpoints.
    """
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/petalcast-store"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for a job invoked without an explicit store."""
    return f"{store_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    With ``catalog:<database>`` as ``tables_dir``, every job reads its inputs from the catalog by name.
    """
    if tables_dir.startswith(CATALOG):
        return spark.table(f"`{tables_dir[len(CATALOG):]}`.`{name}`")
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside the block free their shuffle files when they end, not when memory runs short."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder of the store and read it from there, so that an expensive
    step that several branches need is computed once and outlives a lost executor."""
    path = new_run_dir(df.sparkSession, job)
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(pages: DataFrame) -> DataFrame:
    """Deal API replies out by ``response_id`` before parsing, since one file may hold very many."""
    return pages.repartition("response_id")
