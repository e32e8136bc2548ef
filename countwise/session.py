"""Where jobs put the files they write for themselves.

Jobs that must materialise intermediate results (a checkpoint, a written table,
a streaming checkpoint) put them under the shared folder the cluster names in
``spark.checkpoint.dir``, never in a machine-local temporary folder.  Each call
takes a fresh, uniquely named sub-folder, so no run overwrites another's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be named by ``spark.checkpoint.dir`` (or set on the
    SparkContext); without it this raises.  Only in local mode, where the
    driver and the executors share one machine, is a missing setting filled
    with a new temporary folder, which also becomes the context's checkpoint
    folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="countwise-")
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise ValueError(
            "spark.checkpoint.dir is not set: jobs that write intermediate tables "
            "need a folder shared by all executors"
        )
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder, named after ``label``."""
    return f"{shared_dir(spark)}/countwise/{label}-{uuid.uuid4().hex}"
