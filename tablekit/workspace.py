"""Where jobs write the tables they produce.

Jobs that must leave a table behind (an enriched feed, a quarantine, a stream's
progress) write below the shared folder that the cluster names in
``spark.checkpoint.dir``.  Tables written to cut long lineages (such as
the feed positions) go there too, so that a lost executor only costs a re-read
of written data.

The folder is read from the session.  Nothing here invents a machine-local
folder: on a cluster that would be invisible to the executors.
"""

from __future__ import annotations

import atexit
import hashlib
import os
import re
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: writing to a local temporary folder
    would silently break on a multi-node cluster.
    """
    root = spark.conf.get(_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an HDFS or object-store path)"
        )
    return root.rstrip("/")


def dataset_key(source: str) -> str:
    """A short, stable folder name for one input folder."""
    norm = os.path.normpath(source)
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm)) or "root"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{tail}-{digest}"


def output_path(spark: SparkSession, source: str, *parts: str) -> str:
    """Folder for a job's output: ``<shared root>/tablekit/<input key>/<parts>``."""
    return "/".join([shared_root(spark), "tablekit", dataset_key(source), *parts])


_SCRATCH: list[tuple[SparkSession, str]] = []


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A new folder below the shared root for intermediate tables of this run.

    Folders handed out here are removed when the Python process exits (while
    the session is still up); nothing else is ever removed.
    """
    path = f"{shared_root(spark)}/tablekit-scratch/{kind}/{uuid.uuid4().hex}"
    _SCRATCH.append((spark, path))
    return path


@atexit.register
def _remove_scratch() -> None:
    while _SCRATCH:
        spark, path = _SCRATCH.pop()
        try:
            jvm = spark.sparkContext._jvm
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
        except Exception:  # the session may already be stopped at exit
            pass
