"""Session helpers: shared work folders and the settings jobs rely on."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, else the SparkContext's checkpoint
    folder. A session that runs in one process may name neither and gets a new
    temporary folder; on a cluster that is an error, since no local folder is
    shared between machines.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[[^\]]*\])?$", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = tempfile.mkdtemp(prefix="ledgerline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/ledgerline/{purpose}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise df as a Parquet table in the shared folder and read it back.

    Used before operators that read the same rows several times, so that the
    upstream work runs once, a lost executor does not replay it, and later
    reads are columnar (only the columns a step needs are read).
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "tables")
    df.write.parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Operators that run Python on executors (grouped pandas fits, vectorised
    UDFs) call this; it zips the installed package and hands it to
    ``addPyFile``, which distributes it with the job. Deployments that already
    ship the package (``--py-files``, an image) are unaffected.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="ledgerline-code-"), "ledgerline.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.join("ledgerline", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(app)
