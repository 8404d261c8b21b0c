"""Look up a job by name: ``run_<name>`` in the plan and streaming modules."""

from __future__ import annotations

from collections.abc import Callable

from petalcast.plans import (
    auction,
    auction_fetch,
    calendar,
    dashboard,
    event_list,
    live_fetch,
    marts,
    models,
    published,
    quality,
    sales,
    school_fetch,
    school_keys,
    weather,
    weather_fetch,
    weather_lead,
)
from petalcast.streaming import auction as auction_stream
from petalcast.streaming import calendar as calendar_stream
from petalcast.streaming import price_and_temp as price_and_temp_stream
from petalcast.streaming import school as school_stream
from petalcast.streaming import weather as weather_stream

MODULES = (marts, sales, auction, auction_fetch, weather, weather_fetch, weather_lead, calendar, school_fetch, school_keys, live_fetch, quality,
           models, dashboard, published, event_list,
           auction_stream, weather_stream, school_stream, calendar_stream,
           price_and_temp_stream)


def find(name: str) -> Callable:
    """The job function ``run_<name>``."""
    for module in MODULES:
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise KeyError(f"no job named {name!r}")


def names() -> list[str]:
    """Names of all jobs."""
    return sorted({n[4:] for m in MODULES for n in dir(m) if n.startswith("run_") and callable(getattr(m, n))})
