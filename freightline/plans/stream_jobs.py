"""Streaming jobs over the source folder; each takes ``(spark, source_dir)``.

Progress and output live under ``<warehouse>/stream_tables/<job>``, so calling a job
again resumes from its checkpoint: rows already processed are not repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightline.plans.warehouse import Warehouse
from freightline.sources.store import TableStore
from freightline.streaming import jobs as S


def _stream_home(wh: Warehouse, job: str) -> tuple[TableStore, str]:
    home = f"{wh.root}/stream_tables/{job}"
    return TableStore(wh.spark, home), f"{home}/_checkpoint"


def shipments_stream_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment lines as a stream, one kept line per shipment ID."""
    wh = Warehouse(spark, source_dir)
    store, ckpt = _stream_home(wh, "shipments_stream_dedup")
    return S.shipments_dedup_stream(spark, f"{source_dir}/shipments.parquet", store, ckpt)


def daily_shipments_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running distinct-shipment count per departure day as lines stream in."""
    wh = Warehouse(spark, source_dir)
    store, ckpt = _stream_home(wh, "daily_shipments_stream")
    return S.daily_shipments_stream(spark, f"{source_dir}/shipments.parquet", wh.source("dossiers"), store, ckpt)


def lane_volume_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running shipment count and weight per lane over deduplicated lines."""
    wh = Warehouse(spark, source_dir)
    store, ckpt = _stream_home(wh, "lane_volume_stream")
    return S.lane_volume_stream(spark, f"{source_dir}/shipments.parquet", wh.source("dossiers"), store, ckpt)


def late_arrival_alerts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per late shipment, while shipment lines and dossiers both stream in."""
    store, ckpt = _stream_home(Warehouse(spark, source_dir), "late_arrival_alerts_stream")
    return S.late_arrival_alerts(spark, f"{source_dir}/shipments.parquet", f"{source_dir}/dossiers.parquet", store, ckpt)


def invoices_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales invoices streamed into the invoice fact, re-issued invoices upserted by ID."""
    wh = Warehouse(spark, source_dir)
    lookups = wh.lookups()
    store, ckpt = _stream_home(wh, "invoices_stream_upsert")
    return S.invoices_stream_upsert(spark, f"{source_dir}/sales_invoices.parquet", lookups, store, ckpt)


def customer_changes_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension versioned from a stream of partner changes; current rows."""
    wh = Warehouse(spark, source_dir)
    store, ckpt = _stream_home(wh, "customer_changes_stream")
    return S.customer_changes_stream(spark, f"{source_dir}/parties.parquet", store, ckpt, wh.as_of)
