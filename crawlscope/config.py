"""Session settings and shared work folders.

Jobs that write intermediate tables, streaming checkpoints or sinks put
them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be shared storage (HDFS, object store, NFS) on a cluster.  Only
a local-mode session without that setting gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a crawlscope job expects; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Temporary folders of local sessions, by application id: a running session takes no new checkpoint setting.
_local_roots: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "crawlscope", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing, a local-mode session gets a temporary folder
    for its lifetime.  On a cluster this raises, so that no job silently
    writes to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        app = spark.sparkContext.applicationId
        if app not in _local_roots:
            _local_roots[app] = tempfile.mkdtemp(prefix="crawlscope-")
        root = _local_roots[app]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) before running jobs that write work tables"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/crawlscope/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, table: str) -> str:
    """Path of one landed Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one result feeds several branches whose agreement matters
    (for example buckets numbered by ``spark_partition_id``): every branch
    then reads the same stored rows instead of recomputing them, and the
    lineage is cut so a lost executor recomputes nothing upstream.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
