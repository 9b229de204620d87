"""A versioned table store with all-or-nothing publication.

Each write lands in a folder of its own, ``<root>/<table>/<version>-<token>``,
and is never overwritten.  A version becomes visible only when one append
to the publication log ``<root>/_published`` names every table it wrote;
that single Spark write is the commit point, so readers see a whole version
or none of it.  A failed or repeated attempt leaves only unpublished
folders behind, which readers ignore.

Snapshot tables hold a full copy per version (readers take the newest);
log tables hold only the rows a version appended (readers take the union
of all published versions).  A log may be compacted: a version publishes a
*base* holding all of its rows so far, and readers then take the newest
base plus the parts published after it.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PUBLISHED = "_published"
_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("part_col", T.StringType()),
        T.StructField("part_value", T.StringType()),
        T.StructField("hidden", T.StringType()),
    ]
)


class Part:
    """One partition of a written folder, published as a table of its own.

    ``hidden`` names columns of the folder that the table does not show.
    """

    def __init__(self, path: str, column: str, value: str, hidden: tuple[str, ...] = ()):
        self.path, self.column, self.value, self.hidden = path, column, value, hidden


def new_version() -> str:
    """A version label that sorts after every earlier label."""
    return f"{time.time_ns():020d}"


def batch_version(batch_id: int) -> str:
    """The version label of a stream's micro-batch."""
    return f"{batch_id:020d}"


class SnapshotStore:
    """Versioned tables under ``root``.

    A store object is meant for one writer. It reads the publication log once,
    keeps the entries that readers still need and adds what it publishes itself,
    so a long stream of versions costs no more for each one (call ``refresh`` to
    see versions published by another process).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cached: list[tuple] | None = None

    def refresh(self) -> None:
        self._cached = None

    # ----------------------------------------------------------------- writing
    def write(self, name: str, df: DataFrame, version: str, partition_by: str | None = None) -> str:
        """Write ``df`` into a new folder for ``version`` and return its path."""
        path = os.path.join(self.root, name, f"{version}-{uuid.uuid4().hex[:8]}")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return path

    def publish(
        self,
        version: str,
        snapshots: Mapping[str, str | Part],
        logs: Mapping[str, str | Part] | None = None,
        bases: Mapping[str, str] | None = None,
    ) -> None:
        """Make the written folders of ``version`` visible, all together.

        ``logs`` append rows to log tables; ``bases`` replace a log's earlier
        parts with one folder holding all its rows up to this version.
        """

        def entry(name: str, target: str | Part, kind: str) -> tuple:
            if isinstance(target, Part):
                return (version, name, target.path, kind, None, target.column, target.value, ",".join(target.hidden))
            return (version, name, target, kind, None, None, None, None)

        rows = [entry(n, t, "snapshot") for n, t in snapshots.items()]
        rows += [entry(n, t, "log") for n, t in (logs or {}).items()]
        rows += [entry(n, t, "base") for n, t in (bases or {}).items()]
        entries = self.spark.createDataFrame(rows, _LOG_SCHEMA).withColumn("published_at", F.localtimestamp())
        # After a failed write nobody knows whether the version is out, so the log is read again.
        known, self._cached = self._cached, None
        entries.coalesce(1).write.mode("append").parquet(os.path.join(self.root, _PUBLISHED))
        if known is not None:
            new = [(version, name, target, kind) for kind, group in (("snapshot", snapshots), ("log", logs), ("base", bases)) for name, target in (group or {}).items()]
            self._cached = _current(known + new)

    # ----------------------------------------------------------------- reading
    def _entries(self) -> list[tuple]:
        """What readers need of the publication log: (version, table, path, kind)."""
        if self._cached is None:
            self._cached = self._read_entries()
        return self._cached

    def _published(self) -> DataFrame:
        """The whole publication log."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(os.path.join(self.root, _PUBLISHED))
        except Exception as err:  # no version published yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], _LOG_SCHEMA)
            raise

    def _read_entries(self) -> list[tuple]:
        log = self._published()
        starts = log.where("kind <> 'log'").groupBy("table_name").agg(F.max("version").alias("start"))
        needed = log.join(starts, "table_name", "left").where("start is null or version >= start")
        rows = needed.select("version", "table_name", "path", "kind", "part_col", "part_value", "hidden").collect()
        return [
            (r.version, r.table_name, r.path if r.part_col is None else Part(r.path, r.part_col, r.part_value, tuple(filter(None, (r.hidden or "").split(",")))), r.kind)
            for r in rows
        ]

    def versions(self) -> list[str]:
        return sorted(r.version for r in self._published().select("version").distinct().collect())

    def tables(self) -> set[str]:
        """The names of all published tables."""
        return {e[1] for e in self._entries()}

    def has_version(self, version: str) -> bool:
        latest = self.latest_version()
        if latest is None or version > latest:
            return False
        return version == latest or not self._published().where(F.col("version") == version).isEmpty()

    def latest_version(self) -> str | None:
        return max((e[0] for e in self._entries()), default=None)

    def _read(self, target: str | Part, schema: T.StructType | None) -> DataFrame:
        if not isinstance(target, Part):
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.parquet(target)
        reader = self.spark.read
        if schema is not None:
            hidden = [T.StructField(c, T.StringType()) for c in target.hidden if c not in schema.fieldNames()]
            full = T.StructType(list(schema.fields) + hidden + [T.StructField(target.column, T.StringType())])
            reader = reader.schema(full)
        df = reader.parquet(target.path)
        return df.filter(F.col(target.column).cast("string") == target.value).drop(target.column, *target.hidden)

    def snapshot(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The newest published copy of a snapshot table, or None."""
        found = sorted(((v, t) for v, n, t, k in self._entries() if n == name and k == "snapshot"), key=lambda e: e[0])
        if not found:
            return None
        return self._read(found[-1][1], schema)

    def log(self, name: str, schema: T.StructType) -> DataFrame:
        """All published rows of a log table (empty when none were published)."""
        entries = sorted((e for e in self._entries() if e[1] == name), key=lambda e: e[0])
        base = [e for e in entries if e[3] == "base"]
        since = base[-1][0] if base else ""
        targets = ([base[-1][2]] if base else []) + [t for v, n, t, k in entries if k == "log" and v > since]
        if not targets:
            return self.spark.createDataFrame([], schema)
        if all(isinstance(t, str) for t in targets):
            return self.spark.read.schema(schema).parquet(*targets)
        out = self._read(targets[0], schema)
        for t in targets[1:]:
            out = out.unionByName(self._read(t, schema))
        return out


def _current(entries: list[tuple]) -> list[tuple]:
    """The entries without those that a newer snapshot or base of their table replaces."""
    starts: dict[str, str] = {}
    for version, name, _, kind in entries:
        if kind != "log":
            starts[name] = max(version, starts.get(name, ""))
    return [e for e in entries if e[0] >= starts.get(e[1], "")]
