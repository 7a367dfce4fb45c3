"""Stored tables: a complete version and the changes made to it since.

A complete version holds all rows. A change names the keys that it replaces and holds
their new rows, so a small refresh writes little. Readers take the newest complete
version and put the later changes over it. Every write goes to a new folder, and it counts
only once Spark's commit has written its ``_SUCCESS`` marker.

A run that fails half way therefore leaves the table as it was, and a table that is being
read is never overwritten. Only one writer per table is assumed.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# vNNNNNNNN: a complete version; cNNNNNNNN.KEY: a change by the column KEY.
_FOLDER = re.compile(r"([vc])(\d{8,})(?:\.(\w+))?")

# A table with more changes, or with changes over this share of its complete version's
# bytes, is written anew.
MAX_CHANGES = 8
MAX_CHANGED_SHARE = 0.5

# Stored tables are read far more often than written, and repeat many values.
COMPRESSION = "zstd"

# Folders that this process named and so may remove.
_run_roots: set[str] = set()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints: the session's
    ``spark.checkpoint.dir``. Local sessions without one get a fresh folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
        root = tempfile.mkdtemp(prefix="funnelkit-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` without storing it, and return the
    view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the work root for one run's tables."""
    root = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _run_roots.add(root)
    return root


def remove_run_root(spark: SparkSession, root: str) -> None:
    """Remove a folder that ``new_run_root`` gave to this run, with all it holds."""
    _run_roots.remove(root)  # any other folder is an error
    parent, name = root.rsplit("/", 1)
    _FS(spark, parent).remove(name)


class _FS:
    """Minimal file-system access through Hadoop's FileSystem, so the same code
    works on local disk, HDFS or object stores."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.path = self._Path(path)
        self.fs = self.path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def children(self) -> list[str]:
        if not self.fs.exists(self.path):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path) if s.isDirectory()]

    def exists(self, child: str) -> bool:
        return self.fs.exists(self._Path(self.path, child))

    def size(self, child: str) -> int:
        return self.fs.getContentSummary(self._Path(self.path, child)).getLength()

    def remove(self, child: str) -> None:
        self.fs.delete(self._Path(self.path, child), True)


class SnapshotTable:
    """One named table under ``root/name``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.location = f"{root.rstrip('/')}/{name}"
        self.own: set[str] = set()  # folders that this object made

    def folders(self) -> list[str]:
        """All folders of the table by age, unfinished ones included."""
        found = filter(_FOLDER.fullmatch, _FS(self.spark, self.location).children())
        return sorted(found, key=lambda name: int(_FOLDER.fullmatch(name)[2]))

    def _next(self, kind: str, key: str = "") -> str:
        last = self.folders()[-1:]
        number = int(_FOLDER.fullmatch(last[0])[2]) + 1 if last else 1
        name = f"{kind}{number:08d}{key and '.'}{key}"
        self.own.add(name)
        return name

    def current(self) -> list[str]:
        """The folders that make up the table now: the newest complete version, then the
        finished changes after it. Empty when nothing was ever written."""
        fs, changes = _FS(self.spark, self.location), []
        for name in reversed(self.folders()):
            if name.startswith("v") and fs.exists(f"{name}/_SUCCESS"):
                return [name, *reversed(changes)]
            if name.startswith("c") and fs.exists(f"{name}/keys/_SUCCESS") and fs.exists(f"{name}/rows/_SUCCESS"):
                changes.append(name)
        return []

    def exists(self) -> bool:
        return bool(self.current())

    def read(self) -> DataFrame | None:
        """The table's rows, or None when it was never written.

        Each change takes its keys out of what was there before it. Adaptive execution
        broadcasts the keys of a change while they are few."""
        base, *changes = self.current() or [None]
        if base is None:
            return None
        table = self.spark.read.parquet(f"{self.location}/{base}")
        for name in changes:
            key = _FOLDER.fullmatch(name)[3]
            keys = self.spark.read.parquet(f"{self.location}/{name}/keys").select(key)
            table = rows_of(table, keys, key, "left_anti").unionByName(self.spark.read.parquet(f"{self.location}/{name}/rows"))
        return table

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as a complete version and return its folder. Readers switch to it
        only when the write has committed."""
        path = f"{self.location}/{self._next('v')}"
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        return path

    def change(self, key: str, keys: DataFrame, new_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace all rows whose ``key`` is in ``keys`` (NULL is a key like others), and
        return the new rows.

        The distinct keys are stored first, and ``new_rows`` gets them read back: it
        returns the rows to put in their place, in the table's columns."""
        path = f"{self.location}/{self._next('c', key)}"
        keys.select(key).distinct().write.parquet(f"{path}/keys", compression=COMPRESSION)
        new_rows(self.spark.read.parquet(f"{path}/keys")).write.parquet(f"{path}/rows", compression=COMPRESSION)
        self._write_anew_if_changed_much()
        return self.spark.read.parquet(f"{path}/rows")

    def upsert(self, key: str, rows: DataFrame) -> DataFrame:
        """Replace all rows that share a ``key`` with one of ``rows``, and return the new
        rows. ``rows`` is evaluated once."""
        path = f"{self.location}/{self._next('c', key)}"
        rows.write.parquet(f"{path}/rows", compression=COMPRESSION)
        written = self.spark.read.parquet(f"{path}/rows")
        written.select(key).distinct().write.parquet(f"{path}/keys", compression=COMPRESSION)
        self._write_anew_if_changed_much()
        return written

    def outgrown_by(self, rows: int) -> bool:
        """Whether a change that brings about so many rows would be followed by writing the
        table anew for its size."""
        base = self.spark.read.parquet(f"{self.location}/{self.current()[0]}").count()
        return self._changed_share() + rows / max(base, 1) > MAX_CHANGED_SHARE

    def _changed_share(self) -> float:
        base, *changes = self.current()
        fs = _FS(self.spark, self.location)
        return sum(map(fs.size, changes)) / fs.size(base)

    def _write_anew_if_changed_much(self) -> None:
        if len(self.current()) - 1 > MAX_CHANGES or self._changed_share() > MAX_CHANGED_SHARE:
            self.write(self.read())

    def remove_outdated(self) -> list[str]:
        """Remove the folders that are no longer part of the table and that this object
        made. Returns those made elsewhere, which their owner has to remove."""
        outdated = [name for name in self.folders() if name not in self.current()]
        for name in self.own.intersection(outdated):
            _FS(self.spark, self.location).remove(name)
        return [f"{self.location}/{name}" for name in outdated if name not in self.own]


def rows_of(df: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``keys``, or isn't with "left_anti". NULL
    counts as a key."""
    wanted = keys.select(keys[key].alias("__wanted"))
    return df.join(wanted, df[key].eqNullSafe(wanted["__wanted"]), how)


class TableStore:
    """A set of stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, SnapshotTable] = {}

    def table(self, name: str) -> SnapshotTable:
        return self._tables.setdefault(name, SnapshotTable(self.spark, self.root, name))

    def read(self, name: str) -> DataFrame | None:
        return self.table(name).read()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next complete version of ``name`` and return it read back."""
        path = self.table(name).write(df)
        return self.spark.read.parquet(path)
