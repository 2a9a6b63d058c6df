"""Warehouse jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

The load jobs run the table's load against the warehouse of ``source_dir``
(validate, merge or append, write) and return the table as committed. The
other jobs read the committed tables, loading them first if needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.functions.text import name_match_keys
from freightline.operators import quality as Q
from freightline.operators.findings import suggest_parties
from freightline.plans.warehouse import Warehouse
from freightline.sources.schemas import SOURCE_TABLES


def _load(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    wh.load(table)
    return wh.table(table)


def dim_customer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension from partners flagged as clients, one current version per code."""
    return _load(spark, source_dir, "DimCustomer")


def dim_supplier_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier dimension from partners flagged as suppliers, one current version per code."""
    return _load(spark, source_dir, "DimSupplier")


def dim_product_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension from the materials list; fails when a product name is empty."""
    return _load(spark, source_dir, "DimProduct")


def dim_equipment_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equipment dimension with each unit's operation type."""
    return _load(spark, source_dir, "DimEquipment")


def dim_location_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension from the port, airport and city lists (city > airport > port per ID)."""
    return _load(spark, source_dir, "DimLocation")


def dim_freight_type_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight mode dimension, replaced on every run."""
    return _load(spark, source_dir, "DimFreightType")


def dim_payment_term_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment term dimension with leniently parsed day counts; only new IDs are appended."""
    return _load(spark, source_dir, "DimPaymentTerm")


def fact_shipments_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment fact: lines with their dossier, resolved, dated, one row per shipment ID."""
    return _load(spark, source_dir, "FactShipments")


def fact_invoices_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice fact from purchases and sales, matched by name, repaired, one row per invoice ID."""
    return _load(spark, source_dir, "FactInvoices")


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all eight dimensions, then both facts; row count per table."""
    return Warehouse(spark, source_dir).build()


def reject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each fact load sets aside, per reason, in rule order (zero counts included)."""
    wh = Warehouse(spark, source_dir)
    parts = []
    for fact in ("FactShipments", "FactInvoices"):
        wh.table(fact)
        counts = wh.side_table(f"reports/{fact}_reject_counts")
        if counts is None:
            wh.load(fact)
            counts = wh.side_table(f"reports/{fact}_reject_counts")
        parts.append(counts)
    return reduce(DataFrame.unionByName, parts).select("fact", "reason", "rows")


def load_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source values that the loads reject or warn about, with the number of source rows that hold each."""
    return Warehouse(spark, source_dir).findings()


def party_match_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every customer or supplier name that the fact loads could not match, the partner with the most similar name."""
    wh = Warehouse(spark, source_dir)
    return suggest_parties(wh.findings(), wh.table("DimCustomer"), wh.table("DimSupplier"))


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every quality rule over the eight dimensions and two facts, one row per (table, rule)."""
    from freightline.operators import dimensions as D
    from freightline.operators import facts as FX

    wh = Warehouse(spark, source_dir)
    reports = [
        D.customer_batch(wh.source("parties"), wh.as_of).report,
        D.supplier_batch(wh.source("parties"), wh.as_of).report,
        D.product_batch(wh.source("materials")).report,
        D.equipment_batch(wh.source("equipment"), wh.source("operation_types")).report,
        D.location_batch(wh.source("places")).report,
        D.freight_type_batch(wh.source("freight_types")).report,
        D.payment_term_batch(wh.source("payment_terms")).report,
        D.date_report(wh.table("DimDate")),
    ]
    for fact, batch_of in (("FactShipments", FX.shipment_batch), ("FactInvoices", FX.invoice_batch)):
        wh.table(fact)
        staged = wh.side_table(f"staging/{fact}")
        reports.append(batch_of(staged).report)
    return reduce(DataFrame.unionByName, reports)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values (null, or NaN in float columns) per column of every source table."""
    wh = Warehouse(spark, source_dir)
    parts = [Q.null_counts(wh.source(name), name) for name in SOURCE_TABLES]
    counts = reduce(DataFrame.unionByName, parts)
    return counts.where(F.col("null_count") > 0).select(
        "table_name", "column_name", "null_count",
        (F.lit(100.0) * F.col("null_count") / F.col("rows")).alias("null_pct"),
    )


def distinct_party_names(wh: Warehouse) -> DataFrame:
    """Distinct non-null partner names seen in partners, shipments and invoices."""
    cols = [
        ("parties", "RaisonSociale"),
        ("shipments", "Client"),
        ("sales_invoices", "RaisonSociale"),
        ("purchase_invoices", "Supplier"),
    ]
    names = reduce(
        DataFrame.unionByName, [wh.source(t).select(F.col(c).alias("name")) for t, c in cols]
    )
    return names.where(F.col("name").isNotNull()).distinct()


def party_match_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match key of every distinct partner name (NFKD, ASCII, punctuation to space, lower)."""
    wh = Warehouse(spark, source_dir)
    return name_match_keys(distinct_party_names(wh), "name", "match_key")


def namesake_parties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partners that collide by match key: non-empty keys held by two or more partner IDs."""
    wh = Warehouse(spark, source_dir)
    parties = wh.source("parties").where(F.col("RaisonSociale").isNotNull()).select("ID", "RaisonSociale")
    names = parties.select(F.col("RaisonSociale").alias("name")).distinct()
    keys = name_match_keys(names, "name", "match_key")
    keyed = parties.join(keys, parties["RaisonSociale"] == keys["name"]).where(F.col("match_key") != "")
    grouped = keyed.groupBy("match_key").agg(
        F.count_distinct("ID").alias("party_count"),
        F.array_sort(F.collect_set("ID")).alias("ids"),
        F.array_sort(F.collect_set("RaisonSociale")).alias("names"),
    )
    return grouped.where(F.col("party_count") >= 2)

