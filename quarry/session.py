"""Session helpers: a configured SparkSession and the shared folder that job outputs go to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


# Session settings for large inputs. Adaptive execution re-plans every shuffle from measured
# sizes: it merges small partitions up to the advisory size, splits skewed join and rebalance
# partitions, and switches a join to broadcast only when the measured side is small.
CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def get_session(app_name: str = "quarry", master: str | None = None, **conf: str) -> SparkSession:
    """Return the active session, or build one with :data:`CLUSTER_DEFAULTS` and ``conf``.

    On a cluster also size ``spark.sql.shuffle.partitions`` (or
    ``spark.sql.adaptive.coalescePartitions.initialPartitionNum``) to about the shuffled bytes
    divided by 128 MiB, and set ``spark.checkpoint.dir`` to a shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**CLUSTER_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Within this block, a setting of the session has another value."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (every executor can reach
    it), and a session without one is refused. In local runs and tests a fresh local folder is
    created instead and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder path that does not exist yet, under the shared work root."""
    return f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
