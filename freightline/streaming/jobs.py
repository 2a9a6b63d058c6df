"""Structured Streaming versions of the shipment and invoice loads.

Every stream reads a table folder (or file) with the file source, keeps its
progress in a checkpoint folder beside the warehouse, and merges its rows through
``foreachBatch`` into a ``KeyedTable``, which rewrites only the hash buckets that a
batch touches (the customer history is kept in ``TableStore`` snapshots). A
deterministic row wins per key, so a micro-batch replayed after a failure changes
nothing: a restarted stream neither loses nor repeats.

Stateful work stays in Spark's state store: the least line per shipment ID is a
streaming ``min`` of a struct (partial aggregation per micro-batch), the daily
count deduplicates (ID, day) pairs before counting. Nothing is dropped by age,
so no watermark is set; state grows with the number of distinct keys.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.functions.dates import DEFAULT_AS_OF, OPEN_EXPIRY, ts_lit
from freightline.operators import dimensions as D
from freightline.operators import facts as FX
from freightline.operators import history as H
from freightline.operators.analytics import MONEY
from freightline.operators.joins import least_per_key
from freightline.sources.keyed import KeyedTable, least_row
from freightline.sources.schemas import SOURCE_SCHEMAS, columns_of
from freightline.sources.store import TableStore


LANE = ["origin_place", "destination_place"]


def file_stream_path(path: str) -> str:
    """A path the file source can watch: a folder as is; a single ``x.parquet`` file as a one-file glob."""
    if path.endswith(".parquet"):
        return path[:-1] + "[t]"
    return path


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_stream_path(path))


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def merge_least(table: KeyedTable, incoming: DataFrame, order: list[Column], largest: bool = False) -> int:
    """Merge ``incoming`` into ``table``: per key the least (or greatest) row under ``order`` is kept."""
    return table.merge(incoming, least_row([c for c in incoming.columns if c not in table.keys], order, largest))


# ---------------------------------------------------------------- shipments


def _least_line_per_id(stream: DataFrame) -> DataFrame:
    cols = FX.SHIPMENT_SOURCE_COLUMNS
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(FX.shipment_dedup_order())], *[F.col(c) for c in cols])
    return (
        stream.where(F.col("ID").isNotNull())
        .groupBy("ID")
        .agg(F.min(packed).alias("_w"))
        .select(*[F.col(f"_w.{c}").alias(c) for c in cols])
    )


def shipments_dedup_stream(
    spark: SparkSession, shipments_path: str, store: TableStore, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One line per shipment ID, the least by (Poids, Volume, nbColis, Client, ID_Equipement, ID_Dossier)."""
    table = KeyedTable(spark, store.table_path("shipments_dedup"), ["ID"])
    stream = _least_line_per_id(read_stream(spark, shipments_path, "shipments", max_files_per_trigger))

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_least(table, batch, FX.shipment_dedup_order())

    _run(stream.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return table.read().select(FX.SHIPMENT_SOURCE_COLUMNS)


def daily_shipments_stream(
    spark: SparkSession, shipments_path: str, dossiers: DataFrame, store: TableStore, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running count of distinct shipment IDs per departure day (stream-static join to dossiers)."""
    table = KeyedTable(spark, store.table_path("daily_shipments"), ["date"])
    stream = read_stream(spark, shipments_path, "shipments", max_files_per_trigger).where(F.col("ID").isNotNull())
    d = dossiers.where(F.col("DateDepart").isNotNull()).select(
        F.col("ID").alias("_dossier"), F.to_date("DateDepart").alias("date")
    )
    counted = (
        stream.join(d, stream["ID_Dossier"] == d["_dossier"])
        .select("ID", "date")
        .dropDuplicates(["ID", "date"])
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("shipment_count"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Update mode emits the full new count of every changed day: the larger count wins.
        merge_least(table, batch, [F.col("shipment_count")], largest=True)

    _run(counted.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return table.read().select("date", F.col("shipment_count").cast("long"))


def late_arrival_alerts(
    spark: SparkSession, shipments_path: str, dossiers_path: str, store: TableStore, checkpoint: str,
    least_delay: int = 1, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One alert per shipment and dossier that arrived ``least_delay`` days late or more; both tables stream in.

    Whichever side comes first waits in the join's state, however long. An alert that is already in the table isn't
    raised again; those that a batch added are ``KeyedTable.changes`` of its version. Lines or dossiers without an ID,
    and dossiers without both dates, give no alert.
    """
    table = KeyedTable(spark, store.table_path("late_arrival_alerts"), ["ShipmentID", "DossierID"])
    lines = read_stream(spark, shipments_path, "shipments", max_files_per_trigger).where("ID is not null")
    late = read_stream(spark, dossiers_path, "dossiers", max_files_per_trigger).select(
        F.col("ID").alias("DossierID"),
        F.col("DateArrivee").alias("PlannedArrivalDate"),
        F.col("DateArriveeReel").alias("ActualArrivalDate"),
        F.datediff(F.to_date("DateArriveeReel"), F.to_date("DateArrivee")).alias("DeliveryVariance"),
    )
    late = late.where(F.col("DeliveryVariance") >= least_delay)
    alerts = lines.select(F.col("ID").alias("ShipmentID"), F.col("ID_Dossier").alias("DossierID")).join(late, "DossierID")
    columns = ["ShipmentID", "DossierID", "PlannedArrivalDate", "ActualArrivalDate", "DeliveryVariance"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_least(table, batch, [F.col("PlannedArrivalDate"), F.col("ActualArrivalDate")])

    _run(alerts.select(columns).writeStream.outputMode("append").foreachBatch(sink), checkpoint)
    return table.read().select(columns)


def lane_volume_stream(
    spark: SparkSession, shipments_path: str, dossiers: DataFrame, store: TableStore, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running shipment count and weight per lane over the deduplicated shipment lines.

    A line gets its lane from the dossiers when it arrives. Each micro-batch merges the least line per ID; the lanes are
    then adjusted by what that changed: the line before is taken off its lane, the line after added to its own. The lanes
    note in the same write up to which merge of the lines they were adjusted, so a batch that stopped half-way is made up
    for once and never counted twice. Weights are summed exactly, so taking one off leaves no rest.
    """
    lines = KeyedTable(spark, store.table_path("lane_lines"), ["ID"])
    lanes = KeyedTable(spark, store.table_path("lane_volume"), LANE)
    stream = _least_line_per_id(read_stream(spark, shipments_path, "shipments", max_files_per_trigger))
    lanes_of = dossiers.select(
        F.col("ID").alias("ID_Dossier"),
        F.col("ID_LieuChargement").alias("origin_place"),
        F.col("ID_LieuLivraison").alias("destination_place"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_least(lines, batch.join(lanes_of, "ID_Dossier", "left"), FX.shipment_dedup_order())
        for version in range(lanes.taken + 1, lines.version + 1):
            lanes.merge(lane_adjustments(lines.changes(version)), F.struct(F.sum("shipment_count").alias("shipment_count"), F.sum("total_weight").alias("total_weight")), version)

    _run(stream.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return lanes.read().where("shipment_count > 0").select(*LANE, "shipment_count", F.col("total_weight").cast("double"))


def lane_adjustments(changes: DataFrame) -> DataFrame:
    """What changed lines add to, or take off, the count and weight of each lane. Lines without a lane count nowhere."""
    sides = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(side).alias("line")) for sign, side in ((-1, "before"), (1, "after"))])
    moved = changes.select(F.inline(sides)).select("sign", "line.*").dropna(subset=LANE)
    weight = F.when(F.col("Poids").isNull() | F.isnan("Poids"), 0.0).otherwise(F.col("Poids")).cast(MONEY)
    return moved.groupBy(*LANE).agg(F.sum("sign").alias("shipment_count"), F.sum(F.when(F.col("sign") > 0, weight).otherwise(-weight)).alias("total_weight"))


# ---------------------------------------------------------------- invoices


def invoices_stream_upsert(
    spark: SparkSession, sales_path: str, lookups: FX.Lookups, store: TableStore, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sales invoices processed as the invoice load does and upserted into the fact by InvoiceID."""
    table = KeyedTable(spark, store.table_path("FactInvoices"), ["InvoiceID"])
    stream = read_stream(spark, sales_path, "sales_invoices", max_files_per_trigger)
    order = [*FX.nulls_last_desc("InvoiceDate"), *FX.nulls_last_desc("TotalAmount")]

    def sink(batch: DataFrame, batch_id: int) -> None:
        classified = FX.classify_invoices(FX.stage_invoices(batch, None), lookups).cache()
        kept = classified.where(F.col("reason").isNull()).select(columns_of("FactInvoices"))
        merge_least(table, kept, order, largest=True)
        unmatched = (
            classified.where(F.col("reason") == "unmatched_customer")
            .select(F.lit(batch_id).cast("long").alias("batch_id"), "match_key")
            .distinct()
        )
        told = store.read("unmatched_customers")
        if told is None or told.where(F.col("batch_id") == batch_id).isEmpty():  # a repeated batch tells nothing new
            store.append("unmatched_customers", unmatched)
        classified.unpersist()

    _run(stream.writeStream.foreachBatch(sink), checkpoint)
    return table.read().select(columns_of("FactInvoices"))


# ---------------------------------------------------------------- customers

_CUSTOMER_HIDDEN = ("_source_modified", "_source_id")
_NO_TIME = dt.datetime(1, 1, 1)


def _later(modified: Column, source_id: Column, cur_modified: Column, cur_id: Column) -> Column:
    """(modified, id) is later than the current version: a dated row beats an undated one."""
    m = F.coalesce(modified, ts_lit(_NO_TIME))
    cm = F.coalesce(cur_modified, ts_lit(_NO_TIME))
    id_ = F.coalesce(source_id, F.lit(-(2**62)))
    cid = F.coalesce(cur_id, F.lit(-(2**62)))
    has, cur_has = modified.isNotNull(), cur_modified.isNotNull()
    return (has & ~cur_has) | ((has == cur_has) & ((m > cm) | ((m == cm) & (id_ > cid))))


def customer_changes_stream(
    spark: SparkSession, parties_path: str, store: TableStore, checkpoint: str,
    as_of: dt.datetime = DEFAULT_AS_OF, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Customer dimension maintained from a stream of partner changes; returns the current rows.

    A batch version replaces the current one only if it is later under the
    load's rule (latest modification, then larger partner ID), so the result
    does not depend on how the changes were batched.
    """
    table = "DimCustomer"
    stream = read_stream(spark, parties_path, "parties", max_files_per_trigger)
    compare = D.customer_batch(spark.createDataFrame([], SOURCE_SCHEMAS["parties"])).compare_columns

    def sink(batch: DataFrame, batch_id: int) -> None:
        cleaned = D.customer_batch(batch, as_of)
        ranked = D.stage_customers(batch).withColumn("CustomerID", F.upper(D.strip_unicode("CodeClient")))
        best = least_per_key(
            ranked.where(F.col("CustomerID").isNotNull() & (F.col("CustomerID") != "")).select(
                "CustomerID", F.col("LastModifiedOnDate").alias("_source_modified"), F.col("ID").alias("_source_id")
            ),
            ["CustomerID"],
            [*FX.nulls_last_desc("_source_modified"), *FX.nulls_last_desc("_source_id")],
            largest=True,
        )
        incoming = cleaned.rows.join(best, "CustomerID")
        current = store.read(table)
        if current is not None:
            cur = current.where("IsCurrent").select("CustomerID", F.col("_source_modified").alias("_cm"), F.col("_source_id").alias("_ci"))
            newer = (
                incoming.join(cur, "CustomerID", "left")
                .where(F.col("_ci").isNull() | _later(F.col("_source_modified"), F.col("_source_id"), F.col("_cm"), F.col("_ci")))
                .drop("_cm", "_ci")
            )
        else:
            newer = incoming
        merged = H.merge_versions(
            current, newer, "CustomerID", "CustomerKey", tuple(compare) + _CUSTOMER_HIDDEN, as_of
        )
        store.write_snapshot(table, merged)

    _run(stream.writeStream.foreachBatch(sink), checkpoint)
    out = store.read(table).where("IsCurrent")
    return out.select(columns_of("DimCustomer"))


def expiry_literal() -> Column:
    return ts_lit(OPEN_EXPIRY)
