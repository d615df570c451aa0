"""Session settings and the shared folders a job writes to.

Jobs never pick a machine-local folder on a cluster: intermediate tables and
outputs go under the shared folder named by ``spark.checkpoint.dir``. Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
import zipfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.civicstat.output.dir"


def build_session(app_name: str = "civicstat", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with partition coalescing and skew splits.

    On a cluster, leave ``shuffle_partitions`` high (a few times the cores);
    AQE starts from it and coalesces shuffle output to ~128 MB partitions,
    and splits any partition over 256 MB and five times the median, such as
    the hot municipality's, in joins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "5")
        .config("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256m")
        .config("spark.sql.files.maxPartitionBytes", "128m")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a new temporary folder; a cluster
    session without one is a configuration error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="civicstat-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def output_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """The folder under which a job keeps its tables when the caller names none.

    ``spark.civicstat.output.dir`` wins when set; otherwise a ``tables``
    folder beside the checkpoints. Each job has its own subfolder, and each
    source folder its own below it, so merges and ledgers of one input never
    touch another input's tables. One-off results go to a ``fresh_dir`` in it.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = f"{shared_dir(spark)}/civicstat-tables"
    folder = f"{root.rstrip('/')}/{job}"
    if source is not None:
        digest = hashlib.md5(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
        folder = f"{folder}/source-{digest}"
    return folder


def fresh_dir(base: str) -> str:
    """A new folder path under ``base`` for one run's tables; nothing is ever written over."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's intermediate files."""
    return f"{shared_dir(spark)}/civicstat-runs/{job}-{uuid.uuid4().hex[:12]}"


def as_local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local or mounted path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"{path} can't be opened as a local file; name a folder that every executor has mounted")
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per session.

    Jobs that run Python on executors need it. The package is zipped into a
    temporary folder of the driver's, from where ``addPyFile`` sends it to
    every executor, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    if getattr(sc, "_civicstat_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="civicstat-package-")), "civicstat.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.join("civicstat", os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    sc._civicstat_shipped = True
