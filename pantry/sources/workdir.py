"""The shared folder for written tables, stream checkpoints and lineage cuts.

On a cluster this must be storage every executor sees (HDFS, object store),
named by the session setting ``spark.checkpoint.dir``; the library reads that
setting and never invents a location there.  A local-mode session without the
setting (a laptop, a test) gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Base folder for tables and checkpoints this library writes.

    Also makes sure ``DataFrame.checkpoint()`` has a folder to write to.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pantry-shared-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at storage shared by all executors")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "pantry", job, uuid.uuid4().hex)
