"""Import of the school key file, the list that calendar fetches start from."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalcast.session import new_run_dir
from petalcast.sinks import store
from petalcast.sources.csv_files import read_csv_korean_by_name

log = logging.getLogger(__name__)

#: Header of the key file for each column of the key list.
KEY_FILE_HEADER = {
    "office_code": "시도교육청코드",
    "office_name": "시도교육청명",
    "school_code": "행정표준코드",
    "school_name": "학교명",
    "school_level": "학교과정명",
}
CODES = ("office_code", "school_code")


def import_school_keys(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Import the CP949 key file at ``path`` as the new key list of ``root`` and return the list.

    Columns are found by their header; one that isn't a code may be missing and is NULL then.  Values stay
    as they are in the file, and empty fields are NULL.  The old list stays until the new one is written.
    """
    found = read_csv_korean_by_name(spark, path)
    missing = [KEY_FILE_HEADER[c] for c in CODES if KEY_FILE_HEADER[c] not in found.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    keys = found.select(*[
        (F.nullif(F.col(f"`{header}`"), F.lit("")) if header in found.columns else F.lit(None).cast("string")).alias(name)
        for name, header in KEY_FILE_HEADER.items()])
    schema = keys.schema
    keys, n_rows = store.counted(keys)
    path = store.write_version(keys, f"{root}/school_keys")
    log.info("school keys: %d rows imported", n_rows())
    return spark.read.schema(schema).parquet(path)


def school_keys(spark: SparkSession, root: str) -> DataFrame | None:
    """The key list imported last, or ``None`` before the first import."""
    return store.read_latest(spark, f"{root}/school_keys")


def run_import_school_keys(spark: SparkSession, path: str, store_dir: str | None = None) -> DataFrame:
    """Import the key file at ``path``."""
    return import_school_keys(spark, path, store_dir or new_run_dir(spark, "school-keys"))
