"""Session helpers: table loading and the shared working folder.

Every job that writes (models, scored tables, CSV exports, stream checkpoints)
writes below one shared folder.  On a cluster that folder is the one the
deployment names in ``spark.checkpoint.dir``; it must be visible to every
executor.  Only a local session without that setting gets a fresh private
folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads the session's checkpoint directory (or ``spark.checkpoint.dir``).
    When neither is set and the master is local, a new private folder is
    created and registered as the checkpoint directory; a cluster session
    without the setting is refused rather than writing to a machine-local
    folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return (sc.getCheckpointDir() or conf_dir).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return (sc.getCheckpointDir() or _LOCAL_ROOTS[key]).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, 'models', 'x')``.

    Spark gives every application a checkpoint folder of its own inside the
    configured one.  Outputs stand beside those, so that models, evaluation
    records and stream positions are found again by later applications.
    """
    return "/".join([checkpoint_root(spark).rpartition("/")[0], "tessera", *parts])


def run_id() -> str:
    """A new, sortable identifier for one run's output folder."""
    return dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the shared folder for one run's output.

    Jobs never overwrite or delete earlier outputs: each run writes a new
    folder, and readers pick the newest (see ``modelstore`` for models).
    """
    return work_path(spark, *parts, run_id())


def data_tag(data_dir: str) -> str:
    """Short stable tag of a data folder, so outputs of different inputs never mix."""
    place = data_dir.rstrip("/") if re.match(r"\w+:", data_dir) else os.path.abspath(data_dir)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def local_session(app: str = "tessera", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for (UI off, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
