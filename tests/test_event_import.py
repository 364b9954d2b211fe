"""Events that come back from JSON lines as they were. All of them are made up for the test."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sessionflow.sources import WEB_EVENTS_SCHEMA, TableStore, import_events
from sessionflow.sources.events import numbers_as_text
from tests.events_factory import event, frame

ITEMS = [(None, "", " Tasse \"é\"\n \\ ", "\U0001F600", 0.1, 9007199254740993), ("2", None, None, None, float("inf"), None), None]


def delivered(df):
    return df.select(F.to_json(F.struct(*df.columns).cast(numbers_as_text(WEB_EVENTS_SCHEMA))).alias("value"))


def test_events_survive_and_damaged_lines_are_kept(spark, tmp_path):
    twice = {"x": ("a", 1, float("nan"), -0.5)}
    rows = [event("view_item", 1, items=ITEMS), event("purchase", 2, items=[], ecommerce=("", 1e300, None, 0.0, 1.5, 2)),
            event("page_view", 3, user=None, params=twice), event("page_view", 3, user=None, params=twice), (None,) * len(WEB_EVENTS_SCHEMA)]
    events = frame(spark, rows)
    bad = ['{"event_date": "2024', "no json", '{"event_timestamp":"12.5"}', '{"event_timestamp":"99999999999999999999"}']
    delivered(events).union(spark.createDataFrame([(x,) for x in bad], "value string")).write.text(str(tmp_path / "new"))
    store = TableStore(spark, str(tmp_path / "tables"), "import_test")
    got = import_events(spark, str(tmp_path / "new"), store)
    assert [f.dataType for f in got.schema] == [f.dataType for f in WEB_EVENTS_SCHEMA] and got.columns == WEB_EVENTS_SCHEMA.names
    assert sorted(map(repr, got.collect())) == sorted(map(repr, events.collect()))
    assert sorted(r.line for r in spark.table("import_test.quarantined_lines").collect()) == sorted(bad)

    # A later delivery replaces the first.
    delivered(events.limit(1)).write.text(str(tmp_path / "next"))
    import_events(spark, str(tmp_path / "next"), store)
    assert spark.table("import_test.web_events").count() == 1 and spark.table("import_test.quarantined_lines").count() == 0
    with pytest.raises(AnalysisException):
        import_events(spark, str(tmp_path / "missing"), store)
