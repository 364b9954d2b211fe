"""Builds small nested event tables for tests. Every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from sessionflow.sources.events import WEB_EVENTS_SCHEMA

# Monday 2024-01-01 00:00 UTC in epoch microseconds.
T0 = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def event(name, t_sec, user="u1", sid=100, params=None, country="NZ", device="desktop", items=None,
          ecommerce=None, source=None, medium=None, ts_source="search", ts_medium="organic"):
    """One raw event ``t_sec`` seconds after T0; ``sid=None`` drops the session id parameter."""
    ps = []
    if sid is not None:
        ps.append(("ga_session_id", (None, sid, None, None)))
        ps.append(("ga_session_number", (None, 1, None, None)))
    if source is not None:
        ps.append(("source", (source, None, None, None)))
    if medium is not None:
        ps.append(("medium", (medium, None, None, None)))
    for k, v in (params or {}).items():
        ps.append((k, v))
    ts = T0 + int(t_sec * 1_000_000)
    day = dt.datetime.fromtimestamp(ts / 1e6, tz=dt.timezone.utc).strftime("%Y%m%d")
    return (day, ts, name, ps, 1, None, None, user, T0, ("shop.test",), (device, "Linux", ("Firefox",)),
            (country, None, None), (ts_source, ts_medium, "(organic)"), ecommerce, items, "WEB", 1)


def frame(spark, rows):
    return spark.createDataFrame(rows, WEB_EVENTS_SCHEMA)
