"""Lossless CSV snapshots for outside tools.

Values keep commas, quotes, line breaks and outer spaces; an empty string is written quoted
(``""``) and NULL as the conventional token ``\\N``, so both survive a round trip.  A value equal
to the token itself would be ambiguous, so the writer refuses such data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.sinks import store

NULL_TOKEN = "\\N"
WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": NULL_TOKEN, "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = dict(WRITE_OPTIONS, multiLine="true")


def write_csv_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` (cast to text) as a new CSV version of ``root`` and return its path."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    clash = reduce(lambda a, b: a | b, [F.col(c) == NULL_TOKEN for c in text.columns])
    if text.where(clash).limit(1).count():
        raise ValueError(f"a value equals the NULL token {NULL_TOKEN!r}; the snapshot would not be lossless")
    path = store.version_path(root, store.next_version(df.sparkSession, root))
    text.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return path


def read_csv_snapshot(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a snapshot back with every column as text, restoring '' and NULL."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
