"""Where jobs write their tables, checkpoints and scratch output.

On a cluster every job writes under the shared folder named by
``spark.checkpoint.dir``. Only a local-mode session without that setting
gets a private temporary folder, which then also becomes the checkpoint
folder, so tests and laptops need no configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF_KEY, None)
    if not root:
        try:
            root = spark.conf.get(_CONF_KEY)
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CONF_KEY} to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="lakecraft-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work root for one run."""
    return f"{work_root(spark)}/lakecraft/{name}-{uuid.uuid4().hex[:12]}"


def new_table_name(prefix: str) -> str:
    """A session-unique identifier for a temporary view or table."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
