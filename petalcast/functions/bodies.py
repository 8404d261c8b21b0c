"""Parsing of API reply bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def whole_json(body: str, schema: T.DataType) -> Column:
    """The text column ``body`` as ``schema``; NULL unless it is one JSON value and nothing else.

    The parser stops at the end of the first value, so the text is wrapped: anything after the value
    then breaks the wrapper.
    """
    wrapped = F.concat(F.lit('{"only":'), F.col(body), F.lit("}"))
    only = T.StructType([T.StructField("only", schema)])
    return F.from_json(wrapped, only, {"allowSingleQuotes": "false"})["only"]
