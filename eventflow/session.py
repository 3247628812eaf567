"""Session settings the operators assume.

Times are handled as epoch milliseconds or as UTC instants, so the session
time zone is pinned to UTC.  Adaptive execution stays on so that Spark can
coalesce small shuffle partitions and split skewed join partitions at run
time.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the run-time SQL settings the library relies on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    A session that runs in one process may lack the setting and then gets a
    temporary folder; on a cluster that raises, because executors do not see
    each other's disks.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set for this session")
        path = tempfile.mkdtemp(prefix="eventflow-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")
