"""Helpers the text operators share: intermediate tables and Arrow-batched text functions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalcast.session import checkpoint_dir, freeing_shuffles
from petalcast.sinks.store import remove_folder

#: A word is a run of characters other than ASCII white space (Java and Python syntax alike).
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

#: Texts handed to a Python function at once.
ROWS_AT_ONCE = 500


def _write_step(df: DataFrame, name: str) -> str:
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This computes an expensive step once, survives lost executors, and tells the optimizer the
    table's real size, so that only tables that are small in fact are broadcast.  The step's shuffle
    files are freed at once.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_write_step(df, name))


@contextmanager
def passing(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``saved``, for a large table that nothing reads after the block; its files are removed then."""
    path = _write_step(df, name)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        remove_folder(df.sparkSession, path)


def small_side(df: DataFrame, max_rows: int = 2_000_000, list_col: str | None = None, max_items: int = 4_000_000) -> DataFrame:
    """Mark a saved table of ids and numbers for broadcast if it has at most ``max_rows`` rows, and at most
    ``max_items`` items in the lists of ``list_col``, if it has such a column.

    Joined to documents, a small list then picks rows without moving any text.  A longer one is joined by
    shuffling both sides.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    if small and list_col:
        small = (df.agg(F.sum(F.size(list_col))).first()[0] or 0) <= max_items
    return F.broadcast(df) if small else df


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], n_col: str, many: int = 10_000) -> DataFrame:
    """Inner join of ``rows`` to ``table``, which has one row per key and in ``n_col`` how many rows ask for it.

    Keys that very many rows share are at most 100,000, so they are broadcast; only the others are shuffled.
    Both tables are read more than once and should be saved ones.
    """
    many = max(many, (table.agg(F.sum(n_col)).first()[0] or 0) // 100_000)
    hot = F.broadcast(table.where(F.col(n_col) > many))
    rest = rows.join(hot.select(*keys), keys, "left_anti").join(table.where(F.col(n_col) <= many), keys)
    return rows.join(hot, keys).unionByName(rest)


def map_texts(df: DataFrame, keep: list[str], text_col: str, start: Callable[[], Callable[[list], Iterable]],
              fields: list[T.StructField]) -> DataFrame:
    """Columns ``keep`` of every row beside ``fields`` computed from its text.

    ``start()`` runs once per task and returns a function from a list of texts (None for NULL) to
    one row tuple per text.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    schema = T.StructType([df.schema[c] for c in keep] + fields)
    types = [to_arrow_type(f.dataType) for f in fields]
    names, k = schema.names, len(keep)

    def run(batches):
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rows = list(compute(part.column(k).to_pylist()))
                columns = [pa.array([r[i] for r in rows], type=t) for i, t in enumerate(types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:k], *columns], names=names)

    return df.select(*keep, df[text_col].alias("text to map")).mapInArrow(run, schema)
