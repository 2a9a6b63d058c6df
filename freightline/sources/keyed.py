"""Tables with one row per key, merged bucket by bucket.

The rows lie in hash buckets of their key. A merge reads and rewrites only the buckets that the incoming keys fall in;
the files of all others stay as they are. Each merge writes into a folder of its own and becomes visible with its commit
record ``_commits/<version>``, which names the folder of every bucket. So a reader needs the newest record alone, however
many merges there were, and a merge that dies half-way leaves no visible trace. Nothing is deleted.

A merge also notes beside each row that it changed what the row was before. ``changes`` returns these pairs, so that counts
and sums over the table can be adjusted instead of being computed anew.

One writer at a time. Null is a key like any other. Columns named ``_stored``, ``_old``, ``_new``, ``_before``, ``_changed``
or ``_bucket`` are refused.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

COMMIT_SCHEMA = "version long, folders array<string>, written string, taken long, schema string"
RESERVED = {"_stored", "_old", "_new", "_before", "_changed", "_bucket"}


def least_row(columns: Sequence[str], order: Sequence[Column], largest: bool = False) -> Column:
    """Of all rows of a key, the least (or greatest) under ``order``, as a struct of ``columns``."""
    packed = F.struct(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]).alias("order"), F.struct(*columns).alias("row"))
    return (F.max(packed) if largest else F.min(packed))["row"]


class KeyedTable:
    """One row per key under ``path``; ``buckets`` counts for a new table only (unset: the session's shuffle partitions)."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._latest: dict | None = None

    # ------------------------------------------------------------ commit records
    def _log(self, version: int) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.path}/_commits/{version}")
        except AnalysisException:  # no such folder
            return None

    def _record(self, version: int) -> dict | None:
        log = self._log(version)
        found = log.collect() if log is not None else []
        return found[0].asDict() if found else None

    def latest(self) -> dict | None:
        """The newest commit record. Versions have no gaps, so it is found by halving, without listing them."""
        if self._latest is None:
            beyond = 1
            while self._log(beyond) is not None:
                beyond *= 2
            known = beyond // 2
            while beyond - known > 1:
                middle = (known + beyond) // 2
                known, beyond = (middle, beyond) if self._log(middle) is not None else (known, middle)
            while known and self._latest is None:  # the last record may have been left unfinished
                self._latest = self._record(known)
                known -= 1
        return self._latest

    @property
    def version(self) -> int:
        return (self.latest() or {"version": 0})["version"]

    @property
    def taken(self) -> int:
        """The number given with the last merge that had one; 0 before."""
        return (self.latest() or {"taken": 0})["taken"]

    # ------------------------------------------------------------ reading
    def _read(self, record: dict, buckets: Sequence[int]) -> DataFrame:
        schema = StructType.fromJson(json.loads(record["schema"]))
        paths = [f"{self.path}/{record['folders'][b]}/_bucket={b}" for b in buckets if record["folders"][b]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame | None:
        """The table as it is now; None before the first merge."""
        record = self.latest()
        return self._read(record, range(len(record["folders"]))) if record else None

    def changes(self, version: int) -> DataFrame:
        """Keys changed by one merge, with ``before`` (null for a new key) and ``after``."""
        record = self._record(version)
        if record is None:
            raise ValueError(f"{self.path} has no merge {version}")
        schema = StructType.fromJson(json.loads(record["schema"]))
        values = StructType([f for f in schema if f.name not in self.keys])
        stored = StructType([*schema, StructField("_before", values), StructField("_changed", BooleanType())])
        written = self.spark.read.schema(stored).parquet(f"{self.path}/{record['written']}") if record["written"] else None
        rows = self.spark.createDataFrame([], stored) if written is None else written.where("_changed")
        return rows.select(*self.keys, F.col("_before").alias("before"), F.struct(*values.names).alias("after"))

    # ------------------------------------------------------------ writing
    def merge(self, incoming: DataFrame, row: Column, taken: int | None = None) -> int:
        """Merge rows into the table and return its new version.

        ``row`` is an aggregate over all rows of a key, stored and incoming: a struct of the other columns, such as
        ``least_row`` or sums. It must not matter in which portions it meets the rows. ``taken`` is stored with the merge,
        in the same write: how far the caller's own input has been worked in.
        """
        if clash := RESERVED & set(incoming.columns):
            raise ValueError(f"columns {sorted(clash)} have a meaning of their own in a keyed table")
        last = self.latest()
        folders = list(last["folders"]) if last else [""] * self.buckets
        values = [c for c in incoming.columns if c not in self.keys]
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(len(folders))).cast("int").alias("_bucket")
        # Rows of one key are combined before the shuffle, so that a frequent key is no burden to its bucket.
        fresh = incoming.groupBy(*self.keys).agg(row.alias("_new")).select(*self.keys, *[F.col("_new")[c].alias(c) for c in values]).persist()
        touched = [r[0] for r in fresh.select(bucket).distinct().collect()]
        written = f"merge-{uuid.uuid4().hex}" if touched else ""
        if touched:
            rows = fresh.withColumn("_stored", F.lit(False))
            if last:
                rows = rows.unionByName(self._read(last, touched).withColumn("_stored", F.lit(True)))
            old = F.first(F.when(F.col("_stored"), F.struct(*values)), ignorenulls=True)
            merged = rows.select("*", bucket).repartition("_bucket").groupBy("_bucket", *self.keys).agg(row.alias("_new"), old.alias("_old"))
            changed = ~F.col("_new").eqNullSafe(F.col("_old"))
            merged.select(
                *self.keys, *[F.col("_new")[c].alias(c) for c in values],
                F.when(changed, F.col("_old")).alias("_before"), changed.alias("_changed"), "_bucket",
            ).write.partitionBy("_bucket").parquet(f"{self.path}/{written}")
            for b in touched:
                folders[b] = written
        schema = fresh.schema.json()
        fresh.unpersist()
        record = dict(version=self.version + 1, folders=folders, written=written, taken=self.taken if taken is None else taken, schema=schema)
        row_of = self.spark.createDataFrame([tuple(record.values())], COMMIT_SCHEMA)
        row_of.coalesce(1).write.mode("append").json(f"{self.path}/_commits/{record['version']}")
        self._latest = record
        return record["version"]
