"""Find what was added to a table of raw replies since an earlier run, without reading any body twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reply_digests(replies: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per value of ``key``, how many replies there are and a digest of their ``columns``."""
    digest = F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))
    return replies.groupBy(key).agg(F.count(F.lit(1)).alias("replies"), digest.alias("digest"))


def replies_of_changed(replies: DataFrame, digests: DataFrame, before: DataFrame | None, key: str) -> DataFrame:
    """All replies of the keys whose row in ``digests`` is not in ``before``, the same table of an earlier run.

    A new reply brings back the earlier ones of its key, since any of them may be the one that counts.  The key
    is a day or month, so the list of changed ones is at most a calendar long; as a filter, it reaches the scan.
    """
    if before is None:
        return replies
    changed = [r[0] for r in digests.exceptAll(before).select(key).distinct().collect()]
    wanted = F.col(key).isin([k for k in changed if k is not None])
    return replies.where(wanted | F.col(key).isNull() if None in changed else wanted)
