"""Where jobs put their outputs.

Jobs write their tables, reports and models under one shared folder. It is the
Spark setting ``spark.churnlens.workspace`` when present, else the cluster's
checkpoint folder (``spark.checkpoint.dir``), which a cluster places on shared
storage. Only a local session with neither setting gets a fresh temporary
folder, kept in the first setting for the rest of the session.

Each job writes below ``<base>/churnlens/<version>/<job>/<input key>``, where
the input key is a short digest of the input location, so reruns over the same
input overwrite the same outputs and different inputs never collide. The
package version keeps outputs of a release with a different storage layout
(streams' progress, stored models) apart.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

from churnlens import __version__


def _base(spark: SparkSession) -> str:
    for key in ("spark.churnlens.workspace", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.churnlens.workspace) to a shared folder")
    folder = spark.sparkContext.getCheckpointDir() or tempfile.mkdtemp(prefix="churnlens-")
    spark.conf.set("spark.churnlens.workspace", folder)  # later calls find the same folder
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder; returns the base folder."""
    base = _base(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/churnlens/_checkpoints")
    return base


def input_key(location: str) -> str:
    """Short stable digest of an input location."""
    return hashlib.sha1(location.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, location: str) -> str:
    """Fixed output folder of ``job`` run over the input at ``location``."""
    return f"{ensure_checkpoint_dir(spark)}/churnlens/{__version__}/{job}/{input_key(location)}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for round trips that need a clean slate."""
    return f"{ensure_checkpoint_dir(spark)}/churnlens/{__version__}/{job}/fresh-{uuid.uuid4().hex}"
