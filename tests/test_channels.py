"""Channel label rules, text cleaning and title casing."""

from pyspark.sql import functions as F

from sessionflow.functions.columns import clean_label, title_words
from sessionflow.operators.channels import label_channels

RULES = [(1, 1, "exact", " Searchly / Organic ", "Searchly organic search"),
         (2, 2, "exact", "searchly / organic", "Old label"),
         (3, 3, "contains", "adnet", "Display advertising"),
         (4, 4, "contains", "shop", "Shop traffic")]


def test_label_cascade(spark):
    rules = spark.createDataFrame(RULES, "rule_id bigint, rule_order int, match_type string, pattern string, "
                                         "channel_label string")
    segs = ["searchly / organic", "x.adnet.example / cpc", "a.b.c.d / referral",
            "deadbeefdeadbeefdeadbeefdeadbeef / cpc", "news_digest-daily / newsletter", "t.co / (none)",
            "shop.example / adnet"]
    df = spark.createDataFrame([(s,) for s in segs], "channel_segment string")
    got = {r.channel_segment: (r.channel_label, r.rule) for r in label_channels(df, rules).collect()}
    assert got["searchly / organic"] == ("Searchly organic search", "exact")
    assert got["x.adnet.example / cpc"] == ("Display advertising", "contains")
    assert got["shop.example / adnet"] == ("Display advertising", "contains")
    assert got["a.b.c.d / referral"] == ("Other technical traffic", "technical")
    assert got["deadbeefdeadbeefdeadbeefdeadbeef / cpc"][1] == "technical"
    assert got["news_digest-daily / newsletter"] == ("News Digest Daily newsletter traffic", "fallback")
    assert got["t.co / (none)"] == ("T.Co traffic", "fallback")


def test_clean_label_and_title_case(spark):
    vals = [(None,), ("  ",), ("nan",), ("None",), (" Chile\t",), ("é",)]
    df = spark.createDataFrame(vals, "v string")
    got = [r.c for r in df.select(clean_label("v").alias("c")).collect()]
    assert got == ["(not set)", "(not set)", "(not set)", "(not set)", "Chile", "é"]
    again = df.select(clean_label(clean_label("v")).alias("c")).collect()
    assert [r.c for r in again] == got
    words = spark.createDataFrame([("t.co",), ("2mdn ads",), ("élan-vital",)], "v string")
    assert [r.t for r in words.select(title_words("v").alias("t")).collect()] == ["T.Co", "2Mdn Ads", "Élan-Vital"]
