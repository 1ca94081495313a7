"""Session helpers: a tuned local session, shared folders for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "stockshift.output.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    On a cluster, build the session with the cluster's own settings instead and
    set ``spark.checkpoint.dir`` to a shared folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("stockshift")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder that checkpoints go to, inside the shared folder of ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh private folder; a cluster
    session without it is an error, because lineage cuts and side outputs must
    land on storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store or HDFS path) before running stockshift jobs"
            )
        configured = tempfile.mkdtemp(prefix="stockshift-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``stockshift.output.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    checkpoints = checkpoint_dir(spark)
    base = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoints).rstrip("/")
    root = f"{base}/stockshift-output"
    spark.conf.set(OUTPUT_DIR_KEY, root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the output root, e.g. ``output_path(spark, "rebalance", "plan")``."""
    return "/".join([output_root(spark), *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A path unique to this call, for intermediate tables that must not collide between runs."""
    return output_path(spark, *parts, uuid.uuid4().hex[:12])


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used after iterative steps, so that a lost executor recomputes from the
    checkpoint instead of replaying every earlier iteration.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def local_path(path: str) -> str | None:
    """The filesystem path behind ``path`` when it is local, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes ``stockshift`` importable in the Python workers of this application.

    Grouped pandas kernels are pickled by reference, so workers import this
    package. When the output root is on a local filesystem (local runs), the
    package is zipped there once per application and added with
    ``addPyFile``; on a cluster the package is expected to be installed on the
    executors or passed with ``--py-files``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    target = local_path(output_path(spark, "_packages", app))
    if target is None:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, "stockshift.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
