"""Output folders: the shared work folder and immutable snapshot versions.

Jobs never overwrite a folder they read, nor delete a path they were given.
Each run writes a new version folder ``<root>/v<millis>-<random>``; a version
counts once its ``_COMMITTED`` marker exists, and readers take the newest
committed one. A rerun after a stop therefore replaces partial output rather
than appending to it. File system calls go through the Hadoop FileSystem API
of the session, so the same code works on HDFS, object stores and local disk.
"""

from __future__ import annotations

import functools
import hashlib
import tempfile
import time
import uuid
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

COMMITTED = "_COMMITTED"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output and lineage cuts.

    It is a ``tagsage`` folder inside the cluster's ``spark.checkpoint.dir``,
    or inside the folder set with ``SparkContext.setCheckpointDir``. Only a
    local session with neither gets a fresh temporary folder, which also
    becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        d = sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagsage-"))
        d = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return f"{d.rstrip('/')}/tagsage"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop FileSystem of ``path`` and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def new_version(root: str) -> str:
    """A fresh version folder name under ``root``; names sort by creation time."""
    return f"{root.rstrip('/')}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, version: str, note: str = "") -> None:
    """Mark a version folder complete."""
    fs, p = filesystem(spark, f"{version}/{COMMITTED}")
    out = fs.create(p, True)
    out.write(bytearray(note.encode("utf-8")))
    out.close()


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly under ``root`` (none if it is missing)."""
    fs, p = filesystem(spark, root)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder under ``root``, if any."""
    fs, p = filesystem(spark, root)
    if not fs.exists(p):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        candidate = f"{root.rstrip('/')}/{name}"
        if exists(spark, f"{candidate}/{COMMITTED}"):
            return candidate
    return None


def read_note(spark: SparkSession, version: str) -> str:
    fs, p = filesystem(spark, f"{version}/{COMMITTED}")
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        lines = []
        while True:
            line = reader.readLine()
            if line is None:
                break
            lines.append(line)
        return "\n".join(lines)
    finally:
        reader.close()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Length and modification time of every input file, to tell whether a
    stored build still matches its inputs."""
    parts = []
    for path in paths:
        fs, p = filesystem(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return "\n".join(sorted(parts))


@functools.lru_cache(maxsize=1)
def code_version() -> str:
    """A digest of this package's code and SQL, so stored outputs made by
    another version of the library are rebuilt rather than reused. The package
    may be a folder or a zip file."""
    digest = hashlib.sha1()

    def add(folder: Traversable) -> None:
        for item in sorted(folder.iterdir(), key=lambda x: x.name):
            if item.is_dir():
                add(item)
            elif item.name.endswith((".py", ".sql")):
                digest.update(item.name.encode() + b"\0" + item.read_bytes())

    add(resources.files(__name__.partition(".")[0]))
    return digest.hexdigest()[:16]
