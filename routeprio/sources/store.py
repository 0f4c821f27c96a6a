"""Tables that readers see either before or after a write, never half written.

A table lives under one root folder of a shared file system (HDFS or
local disk, through Hadoop's FileSystem API):

* ``data/write=<n>-<uuid>/`` holds Parquet files written by one Spark job, in one
  folder for each value of the partition column if there is one; they are never changed once written;
* ``_commits/<n>`` (zero-padded) names the data folders that make up version
  ``n``, one per line, and the version they were made from.  It is created with overwrite disabled *after* the data
  job has succeeded, so creating it is the commit.

Readers take the highest commit.  A job that stops before committing leaves
only an unreferenced data folder behind and the previous version current, so the
job can simply be rerun.  A partitioned table can have some partitions
replaced: the new version names their new folders and the old ones of all others.

Only what this process wrote is ever removed, on request (``clean_up``) or at the end of its use (``temporary``).

The file system must rename atomically, as HDFS and local disks do.  Plain object
stores do not; there two writers could take the same version.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class CommitConflict(RuntimeError):
    """Another writer committed the same version first."""


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs may write to: the session's ``spark.checkpoint.dir``.

    A session without that setting uses the context's checkpoint folder if one
    was set.  Only a local-mode session with neither gets a fresh local folder
    (made the checkpoint folder, since the static setting cannot change once
    the session runs); a cluster session must name a shared one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="routeprio-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


#: Folders and files that this process wrote, the only ones it may remove.
_written: set[str] = set()


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and its path class."""
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path_class(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path_class


def remove_written(spark: SparkSession, path: str) -> bool:
    """Remove a folder or file if this process wrote it; anything else stays."""
    if path not in _written:
        return False
    files, path_class = file_system(spark, path)
    files.delete(path_class(path), True)
    _written.discard(path)
    return True


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/routeprio/{job}/{uuid.uuid4().hex}"


def _store(spark: SparkSession, frame: DataFrame, name: str) -> str:
    path = f"{run_folder(spark, 'stages')}/{name}"
    _written.add(path)
    frame.write.mode("errorifexists").parquet(path)
    return path


def materialize(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to a new folder under the work root and read it back.

    Used for an intermediate result that several branches of a plan read: it
    is computed once, the lineage is cut (a lost executor recomputes from the
    written files, not from the sources), and the read-back carries exact size
    statistics for the optimizer's broadcast decisions.
    """
    return spark.read.schema(frame.schema).parquet(_store(spark, frame, name))


@contextmanager
def temporary(spark: SparkSession, frame: DataFrame, name: str) -> Iterator[DataFrame]:
    """``materialize`` for as long as the ``with`` block runs; then the copy is removed."""
    path = _store(spark, frame, name)
    try:
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        remove_written(spark, path)


class VersionedTable:
    """A Parquet table with atomic, numbered versions under ``root``.

    ``partition_by`` names the column whose values have folders of their own.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None,
                 partition_by: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self._fs, self._Path = file_system(spark, self.root)

    # -- reading ------------------------------------------------------------

    def versions(self) -> list[int]:
        return sorted(int(name) for name in self._names("_commits") if name.isdigit())

    def _names(self, folder: str) -> list[str]:
        path = self._Path(f"{self.root}/{folder}")
        return [status.getPath().getName() for status in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def current_version(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def folders(self, version: int | None = None) -> list[str]:
        """The folders under ``data`` that make up a version."""
        return [line for line in self._commit_lines(version) if not line.startswith("#")]

    def base_of(self, version: int) -> int | None:
        """The version from which a version was made; None if it was made from none."""
        return next((int(line[1:]) for line in self._commit_lines(version) if line.startswith("#")), None)

    def _commit_lines(self, version: int | None) -> list[str]:
        version = self.current_version() if version is None else version
        if version is None:
            return []
        stream = self._fs.open(self._Path(self._commit_path(version)))
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
        finally:
            stream.close()

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}"

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """A version of the table, the newest by default, in one scan."""
        folders = self.folders(version)
        if not folders:
            raise FileNotFoundError(f"no committed version under {self.root}")
        reader = self.spark.read.option("basePath", f"{self.root}/data")
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*[f"{self.root}/data/{folder}" for folder in folders]).drop("write")

    # -- writing ------------------------------------------------------------

    def write(self, frame: DataFrame) -> list[str]:
        """Write ``frame`` and return its new data folders; readers see them after ``commit`` only.

        With a partition column, rows are first dealt out by it, so a day's rows
        make few files however many tasks wrote them; large days are split.
        """
        name = f"write={(self.current_version() or 0) + 1:010d}-{uuid.uuid4().hex}"
        path = f"{self.root}/data/{name}"
        _written.add(path)
        if not self.partition_by:
            frame.write.mode("errorifexists").parquet(path)
            return [name]
        frame.hint("rebalance", self.partition_by).write.mode("errorifexists").partitionBy(self.partition_by).parquet(path)
        return [f"{name}/{part}" for part in self._names(f"data/{name}") if part.startswith(f"{self.partition_by}=")] or [name]

    def commit(self, names: list[str], expected_previous: int | None, base: int | None = None) -> int:
        """Make the named data folders the version after ``expected_previous``, the newest when the work began.

        ``base`` notes from which version the content was made, for ``base_of``.

        Write the commit file under a hidden name, then rename it into place.

        The rename is the commit: it either makes the whole list visible or, if
        another writer took this version number first, fails.
        """
        version = (expected_previous or 0) + 1
        final = self._Path(self._commit_path(version))
        staged = self._Path(f"{self.root}/_commits/.{version:010d}-{uuid.uuid4().hex}")
        out = self._fs.create(staged, False)
        try:
            lines = [*([] if base is None else [f"#{base}"]), *names]
            out.write(bytearray(("\n".join(lines) + "\n").encode("utf-8")))
        finally:
            out.close()
        if self._fs.exists(final) or not self._fs.rename(staged, final):
            raise CommitConflict(f"version {version} of {self.root} was committed by another writer")
        _written.add(self._commit_path(version))
        return version

    def overwrite(self, frame: DataFrame) -> int:
        """Replace the table's content with ``frame``; returns the new version."""
        previous = self.current_version()
        return self.commit(self.write(frame), previous)

    def replace_partitions(self, frame: DataFrame) -> int:
        """Replace the partitions that ``frame`` has rows of; all others stay as they are, unread."""
        previous = self.current_version()
        kept, new = self.folders(previous), self.write(frame)
        replaced = {name.split("/", 1)[1] for name in new if "/" in name}
        return self.commit([name for name in kept if name.split("/", 1)[-1] not in replaced]
                           + [name for name in new if "/" in name or not kept], previous)

    # -- removing -------------------------------------------------------------

    def clean_up(self, keep: int = 2) -> None:
        """Remove all but the newest ``keep`` versions, as far as this process wrote them.

        A version goes before its data: stopped midway, the versions that stay
        can be read, and the next call removes the rest.
        """
        if keep < 1:
            raise ValueError("keep must be at least 1")
        for version in self.versions()[:-keep]:
            remove_written(self.spark, self._commit_path(version))
        used = {folder for version in self.versions() for folder in self.folders(version)}
        for path in [path for path in _written if path.startswith(f"{self.root}/data/")]:
            name = path.removeprefix(f"{self.root}/data/")
            parts = [f"{name}/{part}" for part in self._names(f"data/{name}") if "=" in part]
            if name not in used and not used.intersection(parts):
                remove_written(self.spark, path)
                continue
            for part in set(parts) - used if name not in used else ():
                self._fs.delete(self._Path(f"{self.root}/data/{part}"), True)
