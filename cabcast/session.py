"""Session-level settings shared by the jobs.

Jobs that persist stage tables, fitted models or streaming progress write them
below one shared folder.  That folder comes from the session: the
``spark.cabcast.stageDir`` setting if present, otherwise the cluster's
``spark.checkpoint.dir`` (or the checkpoint folder set on the context).  Only a
single-machine ``local`` session with none of these set gets a fresh temporary
folder; on a cluster the job stops and asks for the setting.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

STAGE_DIR_CONF = "spark.cabcast.stageDir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that stage tables, models and checkpoints go under."""
    for key in (STAGE_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="cabcast-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder configured: set spark.checkpoint.dir (or "
        f"{STAGE_DIR_CONF}) to a folder every executor can reach."
    )


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """Folder of one job's outputs below the shared folder."""
    return "/".join([shared_dir(spark), "cabcast", job, *parts])


def fingerprint(*values: object) -> str:
    """Short stable digest of parameters, used to key resumable outputs."""
    digest = hashlib.sha1(repr(values).encode("utf-8")).hexdigest()
    return digest[:16]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder if not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/cabcast/_checkpoints")
