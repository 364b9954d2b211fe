"""Volumes, drift, shared logins and product pairs against plain-Python answers. All data is made up."""

import datetime as dt
import os
import random
import tempfile
from collections import Counter
from itertools import combinations

import pytest

from sessionflow.operators import curated, reports

DAY = 86_400


def test_products_bought_together(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "web_events.parquet")
    events = curated.events_base(spark.read.parquet(path)).cache()
    baskets = {}
    for r in events.where("event_name = 'purchase' AND ga_session_id IS NOT NULL").collect():
        transaction = r.ecommerce.transaction_id if r.ecommerce else None
        key = (r.user_pseudo_id, r.ga_session_id, transaction if transaction is not None else str(r.event_timestamp))
        first = baskets.get(key)
        if first is None or r.event_timestamp < first[0]:
            names = (next((v for v in (i.item_id, i.item_name, i.item_category) if v is not None), None) for i in r["items"] or () if i)
            baskets[key] = (r.event_timestamp, {n for n in names if n is not None})
    orders = [b for _, b in baskets.values() if b]
    single = Counter(i for b in orders for i in b)
    pairs = Counter(p for b in orders for p in combinations(sorted(b), 2))
    got = {(r.item_a, r.item_b): tuple(r)[2:] for r in reports.products_bought_together(events).collect()}
    assert got and got == {(a, b): (n, single[a], single[b], n / single[a], n / single[b], pytest.approx(n * len(orders) / (single[a] * single[b])))
                           for (a, b), n in pairs.items()}
