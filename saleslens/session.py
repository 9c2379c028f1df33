"""Spark session construction and the shared working folder for written tables."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "saleslens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs rely on.

    The session time zone is pinned to UTC because sale dates and arrival
    times are UTC. AQE is on so small join sides are broadcast at run time and
    skewed partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_settings(spark: SparkSession) -> None:
    """Settings every job relies on, applied to a session built elsewhere too.

    Sale dates and arrival times are UTC, so day boundaries are taken in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only in local mode.

    On a cluster the folder must be configured (``spark.checkpoint.dir``) and
    point at storage every executor can reach; a machine-local folder would
    lose written tables together with the executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local_dir = tempfile.mkdtemp(prefix="saleslens-ckpt-")
    sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Folder of this application inside the checkpoint folder for written tables."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/saleslens-{spark.sparkContext.applicationId}"


def input_version(spark: SparkSession, base: str) -> str:
    """Changes whenever a file below ``base`` is added, removed or rewritten.

    The listing comes back in one call, however many files there are. It goes
    four folders deep; adding or removing a file further down changes its
    folder's time only if that folder is listed.
    """
    jvm = spark.sparkContext._jvm
    levels = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{{*,*/*,*/*/*,*/*/*/*}}")
    found = levels.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(levels)
    listing = re.sub(r"access_time=\d+", "", jvm.org.apache.commons.lang3.ArrayUtils.toString(found))
    return hashlib.sha1(listing.encode("utf-8")).hexdigest()[:12]


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Path of a written table derived from the input folder ``base``."""
    tag = hashlib.sha1(os.path.abspath(base).encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/{tag}/{name}"


_WRITTEN: dict[tuple[str, str], str] = {}


def written_table(spark: SparkSession, base: str, name: str, build, version: str | None = None) -> DataFrame:
    """Write ``build()`` once per application and state of the input folder, then read it back.

    ``version`` is that state, for callers that need several tables and list the
    folder once.

    Writing cuts the lineage of long plans (a lost executor recomputes from
    the written files, not from the raw feed) and lets later reports share one
    computation, the way the enriched snapshot feeds every analysis.
    """
    version = version or input_version(spark, base)
    key = (spark.sparkContext.applicationId, f"{os.path.abspath(base)}::{version}::{name}")
    path = _WRITTEN.get(key)
    if path is None:
        path = f"{table_path(spark, base, name)}-{version}"
        build().write.mode("overwrite").parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(path)


_KEPT: dict[tuple[str, str], object] = {}


def kept_result(spark: SparkSession, base: str, name: str, build):
    """What ``build()`` returns, made once per application and state of the input folder.

    For results of several written tables and figures.
    """
    key = (spark.sparkContext.applicationId, f"{os.path.abspath(base)}::{input_version(spark, base)}::{name}")
    if key not in _KEPT:
        _KEPT[key] = build()
    return _KEPT[key]


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and read it back.

    One job, and the lineage of everything before is cut: a lost executor
    re-reads the files instead of recomputing the plan.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/stages/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)
