"""Session settings, the lake root and the checkpoint folder of a run."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC rendering of timestamps and adaptive
#: execution (runtime coalescing, broadcast conversion and skew-join splits). JSON
#: objects may repeat a key, of which the last value counts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app_name: str = "posada", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Render and bucket timestamps in UTC, as every report is defined in UTC, and accept repeated JSON keys."""
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        spark.conf.set(key, DEFAULT_CONF[key])


def lake_root(spark: SparkSession) -> str:
    """Root of the lake the jobs write to: ``posada.lake.dir`` or the SQL warehouse folder."""
    root = spark.conf.get("posada.lake.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh lake folder for one run of the job ``name``."""
    return f"{lake_root(spark)}/posada/{name}/{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts live there so that a lost executor loses nothing. Where the
    setting is absent, a folder under the lake root is named instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{lake_root(spark)}/posada/_checkpoints")
    return sc.getCheckpointDir()


def cut_lineage(df):
    """Materialise ``df`` as a reliable checkpoint and return it with a short lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
