"""Name normalisation for event and variety names."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's functions with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def strip_ws(c) -> Column:
    """Remove outer ASCII white space (tabs and newlines too, unlike ``trim``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def nfc_collapse(value):
    """Unicode NFC, outer white space removed, inner white-space runs collapsed to one space."""
    if not isinstance(value, str):
        return None
    return " ".join(unicodedata.normalize("NFC", value).split())


@pandas_udf(T.StringType())
def _normalize_batch(s: pd.Series) -> pd.Series:
    return s.map(nfc_collapse)


def normalize_name(c) -> Column:
    """NFC form with white space trimmed and collapsed; NULL stays NULL.

    Spark has no Unicode normaliser, so this is an Arrow-batched pandas UDF.  Callers apply it to
    distinct names (a small table) rather than to every row.
    """
    c = F.col(c) if isinstance(c, str) else c
    return _normalize_batch(c)
