"""Session settings and shared working folders used by the catalog jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the payload rules rely on.  JSON objects with a repeated key are valid
# JSON (the last value wins); Spark's VARIANT parser rejects them unless told otherwise.  Text
# files come in encodings, such as windows-1251, that decode() takes only if all of Java's are allowed.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.legacy.javaCharsets": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job needs and find the checkpoint folder.  Idempotent."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a local
    session without one gets a fresh temporary folder, as in tests; a cluster session without
    a shared folder is an error, because a machine-local folder would not survive the loss of
    that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        configured = tempfile.mkdtemp(prefix="vitrine-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job's outputs under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/vitrine/{job}-{uuid.uuid4().hex}"
