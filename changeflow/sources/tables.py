"""Published tables, change feeds and cursors over plain Parquet.

A :class:`Warehouse` is a folder holding the tables of one layer:

    <root>/tables/<name>/run-<n>-<token>/   Parquet files of one table version
    <root>/feeds/<name>/run-<n>-<token>/    change-feed rows appended by run n
    <root>/_commits/<n>.json                what run n published

A run writes every output into folders no reader knows about, then publishes
them all at once by creating its commit file (written aside and renamed into
place).  The commit names each table's current folder, each feed's segments
and the change-feed cursor, so outputs and cursor become visible together or
not at all; a run stopped before its commit leaves readers on the previous
one.  Replacing a table from its own rows is safe because the new version
goes to a new folder.  One writer per warehouse is assumed.

File operations go through Hadoop's FileSystem, so the root may be any path
the cluster can reach (HDFS, object stores, a shared mount).
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the SparkContext.

    The cluster names its shared folder in ``spark.checkpoint.dir``; when the
    setting is missing on a local session, a folder of our own is created and
    registered.  A cluster without the setting is an error rather than a
    silent machine-local fallback.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="changeflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_root(spark: SparkSession) -> str:
    """A fresh folder for one job's tables, under the session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/changeflow-{uuid.uuid4().hex[:12]}"


class _Files:
    """The few Hadoop FileSystem calls the warehouse needs."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._root = self._path(root)
        self._fs = self._root.getFileSystem(self._conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def names(self, folder: str) -> list[str]:
        path = self._path(folder)
        if not self._fs.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(path)]

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, p: str, text: str) -> None:
        """Write ``text`` beside ``p`` and rename it into place; fail if ``p`` exists."""
        target = self._path(p)
        aside = self._path(f"{os.path.dirname(p)}/.{os.path.basename(p)}.{uuid.uuid4().hex[:8]}.tmp")
        self._fs.mkdirs(target.getParent())
        out = self._fs.create(aside, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if self._fs.exists(target) or not self._fs.rename(aside, target):
            self._fs.delete(aside, False)
            raise RuntimeError(f"another run already published {p}")


class RunStopped(RuntimeError):
    """Raised by a ``before_commit`` hook to abandon a run before it is published."""


class Warehouse:
    """Tables, feeds and a cursor published together by numbered runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = _Files(spark, self.root)

    # -- reading -----------------------------------------------------------

    def runs(self) -> list[int]:
        """Numbers of the published runs, ascending."""
        return sorted(int(n[:-5]) for n in self._files.names(f"{self.root}/_commits")
                      if n.endswith(".json") and not n.startswith("."))

    def state(self) -> dict:
        """The newest commit: run number, table folders, feed segments and cursor."""
        runs = self.runs()
        if not runs:
            return {"run": 0, "tables": {}, "feeds": {}, "cursor": None}
        return json.loads(self._files.read_text(f"{self.root}/_commits/{runs[-1]:08d}.json"))

    def has_table(self, name: str) -> bool:
        return name in self.state()["tables"]

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The published version of a table, or None if it was never published."""
        entry = self.state()["tables"].get(name)
        if entry is None:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(entry)

    def feed(self, name: str, schema: T.StructType, from_version: int | None = None) -> DataFrame:
        """Published change-feed rows of a table (empty with ``schema`` if none).

        With ``from_version``, only segments holding that version or later are
        read, so an incremental reader never lists or scans older files.
        """
        segments = self.state()["feeds"].get(name, [])
        if from_version is not None:
            segments = [s for s in segments if s["versions"] and max(s["versions"]) >= from_version]
        if not segments:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[s["path"] for s in segments])

    def feed_versions(self, name: str) -> list[int]:
        """Commit versions published in a table's change feed."""
        return sorted({v for s in self.state()["feeds"].get(name, []) for v in s["versions"]})

    def next_feed_version(self, name: str) -> int:
        versions = self.feed_versions(name)
        return versions[-1] + 1 if versions else 0

    def cursor(self, default: int = 0) -> int:
        """The published change-feed cursor (the next version to read)."""
        c = self.state().get("cursor")
        return default if c is None else int(c)

    def source(self) -> str | None:
        """The stream that last named itself when it published."""
        return self.state().get("source")

    # -- writing -----------------------------------------------------------

    def register(self, tables: Mapping[str, str]) -> dict:
        """Publish existing Parquet paths as table versions without copying them.

        The paths are only read; a later replacement of such a table writes a
        new folder, so the registered files are never changed.
        """
        prev = self.state()
        run = prev["run"] + 1
        commit = {"run": run, "tables": {**prev["tables"], **dict(tables)}, "feeds": prev["feeds"],
                  "cursor": prev.get("cursor"), "source": prev.get("source")}
        self._files.publish_text(f"{self.root}/_commits/{run:08d}.json", json.dumps(commit, indent=1))
        return commit

    def write_version(self, name: str, df: DataFrame) -> tuple[str, DataFrame]:
        """Write a new version of a table that no reader sees yet; returns its path and the rows read back.

        For tables that others are computed from: give the path to
        :meth:`publish` and compute from the rows.
        """
        path = f"{self.root}/tables/{name}/run-{self.state()['run'] + 1:08d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return path, self.spark.read.schema(df.schema).parquet(path)

    def publish(self, tables: Mapping[str, DataFrame | str] | None = None,
                feeds: Mapping[str, tuple[DataFrame | Callable[[dict], DataFrame], list[int]]] | None = None,
                cursor: int | None = None,
                before_commit: Callable[[], None] | None = None,
                source: str | None = None) -> dict:
        """Write new table versions and feed segments, then publish them with ``cursor``.

        A table given as a path is published as it is (see :meth:`write_version`).
        ``feeds`` maps a table name to (rows, versions they carry); rows may
        also be a function of the just-written tables (name to DataFrame read
        back from Parquet), so a feed derived from a new table version does
        not recompute it.  Tables not named keep their published version;
        ``cursor`` None keeps the cursor.
        ``source`` names the stream the rows come from; a feed written by
        another stream starts afresh.
        ``before_commit`` runs after every write and before the commit; if it
        raises, nothing becomes visible.
        """
        prev = self.state()
        run = prev["run"] + 1
        token = uuid.uuid4().hex[:8]
        folder = f"run-{run:08d}-{token}"
        new_tables = dict(prev["tables"])
        written = {}
        for name, df in (tables or {}).items():
            if isinstance(df, str):
                new_tables[name], written[name] = df, self.spark.read.parquet(df)
            else:
                new_tables[name], written[name] = self.write_version(name, df)
        new_feeds = {k: list(v) for k, v in prev["feeds"].items()}
        for name, (df, versions) in (feeds or {}).items():
            if callable(df):
                df = df(written)
            path = f"{self.root}/feeds/{name}/{folder}"
            df.write.mode("errorifexists").parquet(path)
            if source is not None and source != self.source():
                new_feeds[name] = []
            new_feeds.setdefault(name, []).append({"path": path, "versions": sorted(versions)})
        if before_commit is not None:
            before_commit()
        commit = {
            "run": run,
            "tables": new_tables,
            "feeds": new_feeds,
            "cursor": prev.get("cursor") if cursor is None else int(cursor),
            "source": source or prev.get("source"),
        }
        self._files.publish_text(f"{self.root}/_commits/{run:08d}.json", json.dumps(commit, indent=1))
        return commit
