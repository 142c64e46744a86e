"""Session settings and the shared folder that jobs store tables and checkpoints in."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: UTC everywhere, adaptive execution on.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

STORE_CONF = "fieldscan.store.dir"


def build_session(master: str = "local[*]", app_name: str = "fieldscan", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; a private one only when unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fieldscan jobs")
        configured = tempfile.mkdtemp(prefix="fieldscan-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder a job stores its tables in for one input folder.

    ``fieldscan.store.dir`` names the root; otherwise the tables go under the shared
    checkpoint folder.  The input folder's path (and the library version, whose stored
    layout it is) keys the subfolder, so rerunning a job on the same input writes to, and
    deduplicates against, the same tables.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/fieldscan-store"
    from fieldscan import __version__

    location = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    key = hashlib.sha1(f"{location}|{__version__}".encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{key}/{job}"


def staging_path(spark: SparkSession, label: str) -> str:
    """A new folder name in the shared checkpoint folder, removed when the application ends."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/fieldscan-stage/{label}-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan in a single pass and
    stores columns, so later readers prune to the columns they need.  Each call writes a
    new folder; executors lost afterwards cost no recomputation.
    """
    path = staging_path(df.sparkSession, label)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
