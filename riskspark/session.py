"""Session settings and the shared work folder of a job.

Jobs write intermediate and output tables under the folder the cluster names
in ``spark.checkpoint.dir`` (shared storage every executor can reach), so a
lost executor never loses a written table and lineage can be cut by
reading a written table back.
"""

from __future__ import annotations

import datetime as _dt
import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on; applied by `build_session` and by `tune`.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "riskspark", conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir``); a local-mode
    session without one gets a fresh folder of its own, since there the
    driver's disk is the only disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        path = tempfile.mkdtemp(prefix="riskspark-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of `job` under the shared checkpoint folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{checkpoint_dir(spark)}/riskspark/{job}/{stamp}_{uuid.uuid4().hex[:8]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers (once per application).

    Jobs that run Python on executors (Arrow batch functions) need it; the
    zip is built on the driver and distributed by Spark like `--py-files`.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="riskspark-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "riskspark"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
