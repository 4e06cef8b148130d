"""Session helpers: a shared working folder for job outputs, and this package on
every executor.

Jobs that save models, append run records or keep streaming progress need a
folder every executor can reach. The cluster names one in
``spark.checkpoint.dir``; it is read from the session and only set here when it
is missing and Spark runs in local mode (a laptop or a test), where a fresh
temporary folder is safe.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

_shared_with: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one in local mode."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; a cluster job needs a shared folder for its outputs"
        )
    root = tempfile.mkdtemp(prefix="tabflow-checkpoints-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return _join(checkpoint_root(spark), "tabflow-runs", f"{label}-{stamp}-{uuid.uuid4().hex[:12]}")


def path_join(root: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    return _join(root, *parts)


def share_package(spark: SparkSession) -> None:
    """Let the session's Python workers import this package.

    Jobs with Python functions call this first, so that they also run where the
    package is only on the path of Spark's driver. It is sent once per
    application.
    """
    application = spark.sparkContext.applicationId
    package = Path(__file__).resolve().parent
    if application in _shared_with or not package.is_dir():
        return
    folder = tempfile.mkdtemp(prefix=f"{package.name}-package-")
    archive = shutil.make_archive(os.path.join(folder, package.name), "zip", package.parent, package.name)
    spark.sparkContext.addPyFile(archive)
    _shared_with.add(application)
