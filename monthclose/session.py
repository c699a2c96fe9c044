"""Where jobs keep the tables they write.

Jobs write their stores under the shared folder the cluster names in
``spark.checkpoint.dir``; each call takes a fresh sub-folder so it only ever
replaces files it wrote itself. On a cluster the setting is required. A local
session (master ``local[...]``), whose only machine is the whole cluster,
gets a fresh temporary folder when the setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    base = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if base:
        return base
    if spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="monthclose-")
        spark.conf.set(CHECKPOINT_KEY, base)
        return base
    raise RuntimeError(f"{CHECKPOINT_KEY} is not set; jobs need a folder shared by the cluster to store their tables")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path ``<spark.checkpoint.dir>/monthclose/<job>-<uuid>`` (not yet created)."""
    return os.path.join(shared_dir(spark), "monthclose", f"{job}-{uuid.uuid4().hex[:12]}")
