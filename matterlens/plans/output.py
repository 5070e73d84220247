"""Where jobs store their tables.

Jobs write under an explicit ``out_dir`` when one is given.  Otherwise they
write under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach.  Only a local-mode session without that
setting falls back to one folder under the system temporary directory, so
that separate local sessions find each other's stored runs.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint root, making sure checkpoints can be taken.

    This is ``spark.checkpoint.dir`` when configured, else the folder given to
    ``setCheckpointDir`` (Spark adds a per-application subfolder below it).
    Only a local-mode session with neither falls back to a local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = os.path.join(tempfile.gettempdir(), "matterlens-local")
    sc.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, out_dir: str | None, job: str, source_dir: str) -> str:
    """``out_dir`` if given, else a folder per job and source folder beside the shared checkpoints."""
    if out_dir:
        return out_dir
    source = source_dir.rstrip("/")
    key = f"{os.path.basename(source)}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
    return os.path.join(checkpoint_dir(spark), "matterlens-output", job, key)


def history_dir(spark: SparkSession, out_dir: str | None, job: str, source_dir: str) -> str:
    """``out_dir`` if given, else one folder for all dated extracts that lie beside each other."""
    return output_dir(spark, out_dir, job, os.path.dirname(source_dir.rstrip("/")))
