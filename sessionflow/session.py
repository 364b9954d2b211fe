"""Spark session settings and the shared storage folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that the operators rely on or benefit from at scale.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed session key in the cut-off join even though the session
    # roll-up after it then needs its own (pre-aggregated) exchange.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sessionflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Java's own limit, in bytes of code.
_LONGEST_FUNCTION = "spark.sql.codegen.hugeMethodLimit"


@contextmanager
def compiled_functions(spark: SparkSession) -> Iterator[None]:
    """Run wide queries as compiled code. Java only interprets functions of over 8,000 bytes, which takes far longer, so
    Spark shall not make such functions of a whole stage. The session's setting is restored afterwards."""
    before = spark.conf.get(_LONGEST_FUNCTION)
    spark.conf.set(_LONGEST_FUNCTION, "8000")
    try:
        yield
    finally:
        spark.conf.set(_LONGEST_FUNCTION, before)


def shared_dir(spark: SparkSession) -> str:
    """Folder for written tables and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode
    session without that setting gets a fresh temporary folder, which then
    becomes the context's checkpoint folder so every later call agrees.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sessionflow-"))
        found = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")
