"""All-or-nothing table writes on plain Parquet folders.

A table lives in ``<root>/<name>/``. Every write goes to a fresh folder
``batch=<n>`` and becomes visible only when its commit record
``_commits/<n>`` (one JSON row: version, mode, row count) is written after the
data. A commit is either a ``snapshot`` (the whole table, as a dimension merge
produces) or an ``append`` (new fact rows). Readers take the latest snapshot
plus every append committed after it, and name those folders explicitly, so a
job that dies mid-write leaves no visible trace; the next attempt writes the
same folder again in overwrite mode. Nothing is ever deleted.

Tables are committed one by one. ``publish`` then notes the present versions of several tables together as the next
*state*, so readers that ask for a state see all of them as they were at that point, also while a load is at work.

This is how an expire-and-insert merge, a fact append or a resumed build stays
consistent without ``MERGE`` support in Parquet, and why facts are appended
batch by batch instead of being rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version long, mode string, rows long, committed_at string, inputs string"
STATE_SCHEMA = "state long, versions map<string,long>"


class TableStore:
    """Committed Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._logs: dict[str, list] = {}

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def commits(self, name: str) -> list:
        """Commit records of ``name`` in version order (a handful of tiny rows).

        Read once per store object; this object's own commits are added as made.
        """
        if name not in self._logs:
            try:
                log = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.table_path(name)}/_commits/*")
                self._logs[name] = sorted(
                    [(r["version"], r["mode"], r["rows"], r["inputs"]) for r in log.collect()], key=lambda r: r[0]
                )
            except AnalysisException:
                self._logs[name] = []
        return [dict(version=v, mode=m, rows=n, inputs=i) for v, m, n, i in self._logs[name]]

    def states(self) -> list[dict[str, int]]:
        """The published states, oldest first: the version of each table."""
        try:
            found = self.spark.read.schema(STATE_SCHEMA).json(f"{self.root}/_states/*").collect()
        except AnalysisException:
            return []
        return [r["versions"] for r in sorted(found, key=lambda r: r["state"])]

    def publish(self, names: Sequence[str]) -> dict[str, int]:
        """Make the present versions of the tables the next state, in one write."""
        versions = {name: self.commits(name)[-1]["version"] for name in names if self.exists(name)}
        state = len(self.states()) + 1
        record = self.spark.createDataFrame([(state, versions)], STATE_SCHEMA)
        record.coalesce(1).write.mode("overwrite").json(f"{self.root}/_states/{state}")
        return versions

    def visible_versions(self, name: str, version: int | None = None) -> list[int]:
        """The batches that make up the table, as it is now or as it was at ``version``."""
        log = [r for r in self.commits(name) if version is None or r["version"] <= version]
        snapshots = [r["version"] for r in log if r["mode"] == "snapshot"]
        start = snapshots[-1] if snapshots else 0
        return [r["version"] for r in log if r["version"] >= start]

    def exists(self, name: str) -> bool:
        return bool(self.commits(name))

    def row_count(self, name: str, version: int | None = None) -> int | None:
        """Rows of the visible table, from commit records only (no scan)."""
        log = self.commits(name)
        if not log:
            return None
        visible = set(self.visible_versions(name, version))
        return int(sum(r["rows"] for r in log if r["version"] in visible))

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        log = {r["version"]: r for r in self.commits(name)}
        versions = self.visible_versions(name, version)
        if not versions:
            return None
        non_empty = [v for v in versions if log[v]["rows"] > 0] or versions[-1:]
        base = self.table_path(name)
        df = self.spark.read.option("basePath", base).parquet(*[f"{base}/batch={v}" for v in non_empty])
        return df.drop("batch")

    def _write(self, name: str, df: DataFrame, mode: str, partition_by: Sequence[str], inputs: str = "") -> int:
        log = self.commits(name)
        version = (log[-1]["version"] if log else 0) + 1
        path = f"{self.table_path(name)}/batch={version}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        try:
            rows = self.spark.read.parquet(path).count()
        except AnalysisException:
            # An empty partitioned write leaves no data file; store the schema alone.
            self.spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)
            rows = 0
        record = self.spark.createDataFrame(
            [(version, mode, rows, dt.datetime.now(dt.timezone.utc).isoformat(), inputs)], COMMIT_SCHEMA
        )
        record.coalesce(1).write.mode("overwrite").json(f"{self.table_path(name)}/_commits/{version}")
        self._logs.setdefault(name, []).append((version, mode, rows, inputs))
        return version

    def write_snapshot(self, name: str, df: DataFrame, partition_by: Sequence[str] = (), inputs: str = "") -> DataFrame:
        """Replace the table's visible content with ``df``; return the committed table.

        ``inputs`` notes what the table was made from.
        """
        self._write(name, df, "snapshot", partition_by, inputs)
        return self.read(name)

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Add ``df`` as a new batch of the table; return the committed table."""
        self._write(name, df, "append", partition_by)
        return self.read(name)
