"""Writing curated tables, audit records and exports."""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.session import compiled_functions
from sessionflow.sources.events import CSV_OPTIONS, PROPENSITY_SCORES_SCHEMA, READ_CSV_OPTIONS, parse_event_lines, read_table


class StoredTable(NamedTuple):
    table: str   # name in the catalog
    n_rows: int  # counted while the table was written


def point_name(spark: SparkSession, name: str, table: str) -> None:
    """Let ``name`` (``database.table``) stand for the catalog table ``table`` from now on.

    The name is a view, replaced in one step: a reader gets the old table or the new one. With a persistent
    metastore, later applications find it too.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")


class TableStore:
    """Parquet tables in a folder and a catalog database.

    Writing and reading back cuts the lineage, so later stages plan against
    a scan of the stored columns instead of the whole upstream job. Every
    write makes a table of its own: a rebuild leaves earlier results
    readable, and a failed write leaves the last good table in use.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "sessionflow", buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.buckets = buckets or spark.sparkContext.defaultParallelism
        self.newest: dict[str, StoredTable] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}'")

    def new_path(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str, bucket_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as the newest version of table ``name`` and return the stored table.

        Tables bucketed by the same columns lie in equally many buckets, so joins and groupings on them need no shuffle.
        """
        path = self.new_path(name)
        table = f"{self.database}.{name.replace('/', '_')}_{path.rpartition('/')[2]}"
        counted = Observation()
        dealt = df.repartition(self.buckets, *bucket_by) if bucket_by else df
        writer = dealt.observe(counted, F.count("*").alias("n")).write.format("parquet").option("path", path)
        if bucket_by:
            writer = writer.bucketBy(self.buckets, *bucket_by).sortBy(*bucket_by)
        with compiled_functions(self.spark):
            writer.saveAsTable(table)
        self.newest[name] = StoredTable(table, counted.get["n"])
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """The newest version that this store has written."""
        return self.spark.table(self.newest[name].table)

    def publish(self, *names: str) -> None:
        """Make the newest versions readable as ``database.name``."""
        for name in names:
            point_name(self.spark, f"{self.database}.{name}", self.newest[name].table)

    def save_record(self, df: DataFrame, name: str) -> DataFrame:
        """Save a small audit result under ``audits/`` and return the stored copy."""
        return self.write(df.coalesce(1), f"audits/{name}")


def export_table(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write ``df`` to the new folder ``path`` as CSV with a header, JSON lines or Parquet.

    Infinite and NaN numbers are written as missing. Text survives unchanged, and null differs from empty text.
    """
    finite = {f.name: F.when(~F.isnan(f.name) & (F.abs(f.name) != float("inf")), F.col(f.name))
              for f in df.schema if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    writer = df.withColumns(finite).write
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.options(ignoreNullFields=False, timestampFormat=CSV_OPTIONS["timestampFormat"]).json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


_EXPORT_LOG = "table_name string, n_rows bigint, n_columns bigint, format string, path string, exported_at timestamp"


def export_tables(tables: dict[str, DataFrame], folder: str, fmt: str = "csv", database: str = "exports") -> DataFrame:
    """Export tables to ``folder`` and list what is found in the written files.

    Each export has folders of its own. Once all its tables are written, the names ``database.table`` switch to
    it, each in one step, so their readers see only the latest export; :func:`current_exports` lists its folders.
    """
    spark = next(iter(tables.values())).sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder.rstrip('/')}'")
    now, run, rows = dt.datetime.now(), uuid.uuid4().hex, []
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}/{run}"
        export_table(df, path, fmt)
        # JSON names no columns when there are no rows.
        back = read_table(spark, path, fmt, df.schema if fmt == "json" else None, multiLine=fmt == "csv")
        rows.append((name, back.count(), len(back.columns), fmt, path, now))
        options = {"csv": {k: str(v) for k, v in {**READ_CSV_OPTIONS, "multiLine": True}.items()}}.get(fmt, {})
        spark.catalog.createTable(f"{database}.{name}_{run}", path, fmt, df.schema, **options)
    for name in tables:
        point_name(spark, f"{database}.{name}", f"{database}.{name}_{run}")
    written = spark.createDataFrame(rows, _EXPORT_LOG)
    written.coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/log")
    return written


def current_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Format, size and path of the latest export of each table."""
    log = spark.read.parquet(f"{folder.rstrip('/')}/log")
    return log.groupBy("table_name").agg(F.max_by(F.struct(*[c for c in log.columns if c != "table_name"]), "exported_at").alias("x")).select("table_name", "x.*")


def preview(df: DataFrame, n: int = 20, order_by: list[str | Column] | None = None) -> DataFrame:
    """A bounded look at a table, unordered or earliest first."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def normalize_types(df: DataFrame, dates: list[str] = (), timestamps: list[str] = (),
                    strings: list[str] = (), doubles: list[str] = ()) -> DataFrame:
    """Coerce loosely typed columns: bad dates and times and infinities become NULL.

    Dates accept ``yyyy-MM-dd`` or ``yyyyMMdd`` text; times without a zone are UTC; ids become strings.
    """
    out = {}
    for c in dates:
        text = F.col(c).cast("string")
        out[c] = F.coalesce(F.try_to_date(text, F.lit("yyyy-MM-dd")),
                            F.try_to_date(text, F.lit("yyyyMMdd")))
    for c in timestamps:
        text = F.col(c).cast("string")
        out[c] = F.coalesce(F.try_to_timestamp(F.concat(text, F.lit("Z"))), F.try_to_timestamp(text))
    for c in strings:
        out[c] = F.col(c).cast("string")
    for c in doubles:
        v = F.col(c).cast("string").try_cast(T.DoubleType())
        out[c] = F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
    return df.withColumns(out) if out else df


def import_scores(spark: SparkSession, path: str) -> DataFrame:
    """A score log delivered as CSV, one row per record. A value that is no number or time empties its own field only.

    Session ids stay text, with all their digits. A missing file is an error.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in PROPENSITY_SCORES_SCHEMA])
    return normalize_types(read_table(spark, path, "csv", text), timestamps=["scored_at"], doubles=["score"])


def import_events(spark: SparkSession, path: str, store: TableStore) -> DataFrame:
    """Load events delivered as JSON lines, and set aside lines that cannot be read.

    Lines are parsed once, into one stored table. The names ``web_events`` and ``quarantined_lines`` of the store's
    database then switch to its two parts, so an earlier delivery is replaced. A missing delivery is an error.
    """
    store.write(parse_event_lines(spark.read.option("lineSep", "\n").text(path)), "delivered_events")
    table = store.newest["delivered_events"].table
    for name, columns, kept in (("web_events", "* EXCEPT (unread_line)", "IS NULL"), ("quarantined_lines", "unread_line AS line", "IS NOT NULL")):
        spark.sql(f"CREATE OR REPLACE VIEW {store.database}.{name} AS SELECT {columns} FROM {table} WHERE unread_line {kept}")
    return store.read("delivered_events").where("unread_line is null").drop("unread_line")
