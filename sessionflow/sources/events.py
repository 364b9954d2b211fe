"""Declared schemas and scans of the raw event export and the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("double_value", T.DoubleType()),
    T.StructField("float_value", T.DoubleType()),
])

ECOMMERCE = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("purchase_revenue", T.DoubleType()),
    T.StructField("total_item_quantity", T.LongType()),
    T.StructField("tax_value", T.DoubleType()),
    T.StructField("shipping_value", T.DoubleType()),
    T.StructField("unique_items", T.LongType()),
])

ITEM = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_brand", T.StringType()),
    T.StructField("item_category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
])

# One row per collected event, nested as exported.
WEB_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", PARAM_VALUE),
    ]))),
    T.StructField("event_bundle_sequence_id", T.LongType()),
    T.StructField("event_server_timestamp_offset", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("user_first_touch_timestamp", T.LongType()),
    T.StructField("event_dimensions", T.StructType([T.StructField("hostname", T.StringType())])),
    T.StructField("device", T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("web_info", T.StructType([T.StructField("browser", T.StringType())])),
    ])),
    T.StructField("geo", T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
    ])),
    T.StructField("traffic_source", T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("ecommerce", ECOMMERCE),
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField("platform", T.StringType()),
    T.StructField("stream_id", T.LongType()),
])

# Log of purchase-propensity scores written by deployed models.
PROPENSITY_SCORES_SCHEMA = T.StructType([
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("ga_session_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

DEFAULT_START = "20250801"
DEFAULT_END = "20251231"


def scan_events(spark: SparkSession, path: str, start: str = DEFAULT_START,
                end: str = DEFAULT_END) -> DataFrame:
    """Read the event shards whose ``event_date`` lies in ``[start, end]``.

    The range is a plain column predicate, so it becomes a pushed Parquet
    filter, and partition pruning when the export is laid out by
    ``event_date``.
    """
    return (spark.read.schema(WEB_EVENTS_SCHEMA).parquet(path)
            .where(F.col("event_date").between(F.lit(start), F.lit(end))))


def scan_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the propensity score log with its declared schema."""
    return spark.read.schema(PROPENSITY_SCORES_SCHEMA).parquet(path)


# Quotes are doubled, and white space and line breaks kept, so that any text survives.
CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# What the CSV reader makes of a field without quotes or text. Being no real text, it keeps "" apart from null.
READ_CSV_OPTIONS = {**CSV_OPTIONS, "nullValue": "\0"}


def read_table(spark: SparkSession, source: str, fmt: str = "parquet",
               schema: T.StructType | None = None, **options) -> DataFrame:
    """Load a Parquet, CSV or JSON file set, or a catalog table (``fmt="table"``).

    ``options`` go to Spark's reader. JSON files hold one document each unless ``multiLine`` is false.
    A missing input raises, as Spark's readers do.
    """
    if fmt == "table":
        return spark.table(source)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.options(**{"multiLine": True, **READ_CSV_OPTIONS, **options}).csv(source)
    if fmt == "json":
        return reader.options(**{"multiLine": True, **options}).json(source)
    if fmt == "parquet":
        return reader.options(**options).parquet(source)
    raise ValueError(f"unknown format {fmt!r}")


def numbers_as_text(kind: T.DataType) -> T.DataType:
    """The same type with text in place of whole numbers, as warehouses export them to JSON."""
    if isinstance(kind, T.LongType):
        return T.StringType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(numbers_as_text(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, numbers_as_text(f.dataType)) for f in kind])
    return kind


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Typed event columns of JSON lines in the column ``value``, and ``unread_line`` with each line that is no event.

    A line whose whole numbers would not keep all their digits counts as unread too.
    """
    texts = numbers_as_text(WEB_EVENTS_SCHEMA)
    fields = T.StructType([*texts.fields, T.StructField("_unread", T.StringType())])
    parsed = lines.select("value", F.from_json("value", fields, {"columnNameOfCorruptRecord": "_unread"}).alias("p"))
    typed = parsed.select("value", "p._unread", F.when(F.col("p").isNotNull(), F.struct(*[F.col(f"p.{c}") for c in texts.names])).alias("texts"))
    typed = typed.withColumn("event", F.col("texts").try_cast(WEB_EVENTS_SCHEMA))
    whole = F.col("_unread").isNull() & F.col("texts").isNotNull() & F.col("event").cast(texts).eqNullSafe(F.col("texts"))
    return typed.select(F.when(whole, F.col("event")).alias("event"), F.when(~whole, F.col("value")).alias("unread_line")).select("event.*", "unread_line")
