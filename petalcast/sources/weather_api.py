"""The daily-weather API as a Spark data source.

``register_weather_api`` makes the format ``daily_weather`` known to a session.  Its options are ``stations``
(numbers between commas), ``start`` and ``end`` (``yyyy-MM-dd``, both included); its rows are the raw replies, one
per station and month, each asked for by a task of its own.  Store them before using them twice: every action
on the source asks the API again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import sys
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from petalcast.sources.http import Transport, weather_reply
from petalcast.streaming.weather import PAGE_SCHEMA

# The reader runs on executors; ship it with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "daily_weather"


@dataclass
class StationMonth(InputPartition):
    """One request: a station and the first and last day asked for, as ``yyyyMMdd``."""

    response_id: int
    station: int
    start: str
    end: str


def month_ranges(start: dt.date, end: dt.date) -> Iterator[tuple[dt.date, dt.date]]:
    """First and last day of each part that the months cut from ``start`` to ``end``."""
    while start <= end:
        following = (start.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        yield start, min(end, following - dt.timedelta(days=1))
        start = following


class WeatherReader(DataSourceReader):
    """Plans the requests once and sends each from its task."""

    def __init__(self, transport: Transport, options: dict[str, str]):
        missing = [o for o in ("stations", "start", "end") if not options.get(o)]
        if missing:
            raise ValueError(f"{FORMAT} needs the options {', '.join(missing)}")
        self.transport = transport
        self.stations = sorted({int(s) for s in options["stations"].split(",")})
        self.start, self.end = (dt.date.fromisoformat(options[o]) for o in ("start", "end"))

    def partitions(self) -> list[StationMonth]:
        """One request per station and month.  Its reply's id is set here, so a task that runs again keeps it."""
        now, out = time.time_ns(), []
        for station in self.stations:
            for first, last in month_ranges(self.start, self.end):
                digest = hashlib.sha256(f"{station} {first} {last} {now}".encode()).digest()
                out.append(StationMonth(int.from_bytes(digest[:8], "big", signed=True), station, f"{first:%Y%m%d}", f"{last:%Y%m%d}"))
        return out

    def read(self, partition: StationMonth | None) -> Iterator[tuple]:
        """The reply to one request; none when ``start`` lies after ``end``."""
        if partition is not None:
            yield weather_reply(self.transport, partition.response_id, partition.station, partition.start, partition.end)


def register_weather_api(spark: SparkSession, transport: Transport) -> None:
    """Let ``spark.read.format("daily_weather")`` ask the API through ``transport``, which holds the key."""

    class WeatherApi(DataSource):
        @classmethod
        def name(cls):
            return FORMAT

        def schema(self):
            return PAGE_SCHEMA

        def reader(self, schema):
            return WeatherReader(transport, self.options)

    spark.dataSource.register(WeatherApi)
