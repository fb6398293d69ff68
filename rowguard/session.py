"""Session settings the jobs rely on, and where they keep their state."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every rowguard session needs: filters are evaluated in UTC with
# ANSI semantics, adaptive execution re-plans joins and coalesces small
# shuffles, and the Spark UI (a web server) stays off.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "rowguard", **conf) -> SparkSession:
    """Create or reuse a session with the settings rowguard relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Filters are defined over UTC time; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; on
    a cluster the setting is required, because machine-local folders are not
    visible to other executors.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        d = tempfile.mkdtemp(prefix="rowguard-")
        spark.sparkContext.setCheckpointDir(d)
        return d
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_state_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one job's state."""
    return f"{shared_dir(spark)}/rowguard/{purpose}/{uuid.uuid4().hex}"


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` beside it that tells names apart by case.

    Its results may have columns such as ``Usuario`` and ``usuario`` and still be
    written. The caller's own session keeps its settings.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query that runs within, as soon as it ends.

    Spark otherwise keeps them until the driver happens to collect its garbage, so
    that the files of all steps of a long job pile up on the executors' disks.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
