"""Hand-made event rows for tests, packed into the nested export schema.

Every visitor, session, title and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime

from clickweave.sources.schemas import WEB_EVENTS

NY = datetime.timezone(datetime.timedelta(hours=-4))


def micros(ts: str) -> int:
    dt = datetime.datetime.fromisoformat(ts).replace(tzinfo=datetime.timezone.utc)
    return int(dt.timestamp()) * 1_000_000 + dt.microsecond


def event(ts, name, user, session=None, region=None, items=None, revenue=None, title=None, logged_in=None,
          stream="s1", event_date=None, export_date=None, extra_params=(), transaction=None):
    params = []
    if title is not None:
        params.append(("page_title", (title, None, None, None)))
    if session is not None:
        params.append(("ga_session_id", (None, session, None, None)))
    if logged_in is not None:
        params.append(("logged_in", (logged_in, None, None, None)))
    params.extend(extra_params)
    us = micros(ts)
    if event_date is None:
        # New York dates of the instants used below (daylight time ends 2024-11-03).
        utc = datetime.datetime.fromisoformat(ts)
        offset = 4 if utc < datetime.datetime(2024, 11, 3, 6) else 5
        event_date = (utc - datetime.timedelta(hours=offset)).strftime("%Y%m%d")
    ecommerce = None if items is None and revenue is None and transaction is None else (items, revenue, transaction)
    export = export_date or datetime.datetime.strptime(event_date, "%Y%m%d").date()
    return (event_date, us, name, params, user, stream, ("US", region), ("desktop",), ecommerce, export)


def edge_case_rows():
    """Fifteen rows covering the clickstream, session, funnel and KPI rules."""
    return [
        event("2024-11-01 14:00:00", "page_view", "u1", 1, "Ohio", title="Home"),
        event("2024-11-01 14:00:05", "scroll", "u1", 1, "Ohio", title="Home", logged_in="false"),
        event("2024-11-01 14:00:10", "view_item", "u1", 1, "Ohio", title="A", logged_in="true"),
        event("2024-11-01 14:00:10", "add_to_cart", "u1", 1, "Ohio", items=2, title="A", logged_in="true"),
        event("2024-11-01 14:01:21", "purchase", "u1", 1, "Ohio", items=2, revenue=16.0, title="Pay", logged_in="true"),
        event("2024-11-02 03:59:44", "page_view", "u2", 7, "Utah", title="Home", logged_in="false"),
        event("2024-11-02 04:00:00", "view_item", "u2", 7, "Utah", title="A", logged_in="false"),
        event("2024-11-02 04:00:16", "view_item", "u2", 7, "Utah", logged_in="false"),
        event("2024-11-03 15:00:00", "view_item", "u3", 3, None, title="B", logged_in="false"),
        event("2024-11-03 15:00:01", "page_view", "u3", 3, "Ohio", title="Home", logged_in="false"),
        event("2024-11-04 15:00:00", "page_view", "u4", 4, "", title="Home", logged_in="true"),
        event("2024-11-04 15:00:08", "purchase", "u4", 4, "", items=1, revenue=40.0, title="Pay", logged_in="true"),
        event("2024-11-04 15:00:16", "purchase", "u4", 4, "", items=3, revenue=41.0, title="Pay", logged_in="true"),
        event("2024-11-04 16:00:00", "purchase", None, 9, "Ohio", items=1, revenue=99.0, title="Pay", logged_in="false"),
        event("2024-11-04 17:00:00", "page_view", "u5", None, "Utah", title="Home", logged_in="false"),
    ]


def frame(spark, rows):
    return spark.createDataFrame(rows, WEB_EVENTS)
