"""Where jobs keep their outputs and checkpoints, and file-system steps.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
every output and streaming checkpoint a query creates for itself lives under
it, in a fresh subfolder per run. Only a local session with no such setting
gets a private temporary folder, as tests do.

File-system steps (exists, rename, list) go through Hadoop's FileSystem API
of the session, so they work the same on local disk, HDFS or object stores.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on a local session if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and outputs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="epicount-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of ``name`` (not yet created)."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/epicount/{name}-{uuid.uuid4().hex}"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path``."""
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``; the target must not exist.

    A folder rename is atomic on HDFS and local disk, so readers see either
    no output or all of it. Of two writers that rename to the same target at
    once, one succeeds and the other gets a FileExistsError.
    """
    s, fs = _jvm_path(spark, src)
    d, _ = _jvm_path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(f"output path already exists: {dst}")
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")
    # A folder that another writer put at dst since the check above takes the
    # source in as a subfolder.
    nested = f"{dst.rstrip('/')}/{s.getName()}"
    if path_exists(spark, nested):
        remove_own_folder(spark, nested)
        raise FileExistsError(f"another writer has just made {dst}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (a failed staging folder).

    Never call it on a path that came from an argument, a setting or the data.
    """
    p, fs = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under folder ``path`` (empty if none)."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file at ``path`` holding ``text`` (overwriting)."""
    p, fs = _jvm_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a small file written by :func:`write_marker`, or None."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
