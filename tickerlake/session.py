"""Session settings and the storage locations jobs write to.

All quote times are instants; the jobs compute in UTC. Output tables, with
the stream checkpoints that track them, go under the session's warehouse
directory; lineage checkpoints (``DataFrame.checkpoint``) go under the
cluster's checkpoint directory (``spark.checkpoint.dir``). Both are shared
storage on a cluster, so no job writes to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, the zone every quote time is read in."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/tickerlake"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, read from ``spark.checkpoint.dir``.

    When the cluster names none, a folder under the warehouse is used and
    registered as the SparkContext checkpoint directory, so that
    ``DataFrame.checkpoint()`` lands on the same shared storage as the
    tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def input_key(path: str) -> str:
    """Short stable name for an input location.

    Jobs keep one output folder (and stream checkpoint) per input, so that
    pointing a job at another input never mixes its tables or progress with
    an earlier run's.
    """
    full = path if "://" in path else os.path.abspath(path)
    return hashlib.sha1(full.encode()).hexdigest()[:12]


def table_path(root: str, name: str) -> str:
    """Folder of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}"
