"""Fact builds: shipment lines and invoices resolved to current dimension keys.

A fact load runs in two steps:

1. ``classify_*`` resolves every source row against the current dimensions
   with left lookups and tags it with the first rule it breaks (``reason``,
   null when the row is kept), in the order the load applies its rules. The
   caller materialises this once (a written staging table), so the lookups run
   a single time however many outputs are derived.
2. ``*_batch`` derives from the classified rows the fact itself (one row per
   ID), the rejects, the reject counts per reason, the unmatched names, the
   duplicate report and the quality report.

Lookups go through ``lookup_join`` (size-checked broadcast, salted otherwise)
and the one-row-per-ID rule is a map-side-combined ``min``/``max`` aggregate, so
a hot client name or a heavily repeated ID never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.functions.dates import DEFAULT_AS_OF, calendar_days, date_key, in_calendar, ts_lit
from freightline.functions.text import lookup_name_key, name_match_keys
from freightline.operators import quality as Q
from freightline.operators.joins import broadcast_if_small, least_per_key, lookup_join, nulls_last_asc, nulls_last_desc
from freightline.session import cut_lineage
from freightline.sources.schemas import columns_of


@dataclass
class FactBatch:
    table: str
    rows: DataFrame
    rejects: DataFrame
    reject_counts: DataFrame
    report: DataFrame
    unmatched_names: DataFrame
    duplicates: DataFrame
    date_rejects: DataFrame | None = None


@dataclass
class Lookups:
    """Current dimension rows a fact resolves against, with known row counts."""

    customers: DataFrame | None = None
    suppliers: DataFrame | None = None
    equipment: DataFrame | None = None
    freight_types: DataFrame | None = None
    locations: DataFrame | None = None
    payment_terms: DataFrame | None = None
    sizes: dict | None = None

    def size(self, name: str) -> int | None:
        return (self.sizes or {}).get(name)


def _current(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("IsCurrent")) if "IsCurrent" in dim.columns else dim


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition holds, else null."""
    out = F.lit(None).cast("string")
    for reason, failed in reversed(rules):
        out = F.when(failed, F.lit(reason)).otherwise(out)
    return out


def _rejected_value(values: dict[str, Column]) -> Column:
    """The source value that the broken rule is about, as text; reads the column ``reason``."""
    out = F.lit(None).cast("string")
    for reason, value in values.items():
        out = F.when(F.col("reason") == reason, value.cast("string")).otherwise(out)
    return out


def reject_count_table(classified: DataFrame, fact: str, reasons: list[str], duplicate_ids: DataFrame) -> DataFrame:
    """One row per (fact, reason) in rule order, zero-count reasons included."""
    spark = classified.sparkSession
    order = spark.createDataFrame([(r, i) for i, r in enumerate(reasons)], "reason string, step int")
    lost = classified.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    dup = duplicate_ids.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("rows")).select(
        F.lit("duplicate_id").alias("reason"), "rows"
    )
    counted = lost.unionByName(dup)
    return order.join(F.broadcast(counted), "reason", "left").select(
        F.lit(fact).alias("fact"), "reason", "step", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


# ---------------------------------------------------------------- shipments

SHIPMENT_SOURCE_COLUMNS = ["ID", "ID_Dossier", "Client", "ID_Equipement", "Poids", "Volume", "nbColis"]
SHIPMENT_ORDER_COLUMNS = ("Poids", "Volume", "nbColis", "Client", "ID_Equipement", "ID_Dossier")
SHIPMENT_REASONS = [
    "null_id",
    "bad_date",
    "unmatched_customer",
    "unmatched_equipment",
    "unmatched_freight_type",
    "unmatched_location",
    "duplicate_id",
]


def shipment_dedup_order() -> list[Column]:
    """Least row wins under (Poids, Volume, nbColis, Client, ID_Equipement, ID_Dossier), nulls last."""
    return [x for c in SHIPMENT_ORDER_COLUMNS for x in nulls_last_asc(c)]


def stage_shipments(shipments: DataFrame, dossiers: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Shipment lines with their dossier (left join; no dossier keeps null dossier fields).

    Lines without a dossier number have nothing to meet; their key holds a part of its own, so that they are dealt to
    many tasks however many there are.
    """
    nowhere = F.pmod(F.xxhash64(*shipments.columns), F.lit(1_000_000)) + 1
    part = F.when(F.col("ID_Dossier").isNull(), nowhere).otherwise(0).cast("long")
    lines = shipments.withColumn("_line_key", F.struct(F.col("ID_Dossier").cast("long").alias("id"), part.alias("part")))
    d = dossiers.select(
        F.struct(F.col("ID").cast("long").alias("id"), F.lit(0).cast("long").alias("part")).alias("_dossier_key"),
        "DateDepart", "DateArrivee", "DateDepartReel", "DateArriveeReel", "ValMarchandise",
        "ID_LieuChargement", "ID_LieuLivraison", "ID_Freight",
    )
    joined = lines.join(d, F.col("_line_key") == F.col("_dossier_key"), "left").drop("_line_key", "_dossier_key")
    ship_date = F.coalesce("DateDepart", ts_lit(as_of))
    return joined.withColumn("ShipmentDate", ship_date).withColumn("DateKey", date_key(ship_date))


def customer_name_lookup(customers: DataFrame) -> DataFrame:
    """Client name key -> CustomerKey: lower-cased, stripped names; lowest key wins; '' never matches."""
    keyed = _current(customers).select(lookup_name_key("CustomerName").alias("_lk_name"), "CustomerKey")
    return keyed.where(F.col("_lk_name") != "").groupBy("_lk_name").agg(F.min("CustomerKey").alias("CustomerKey"))


def _id_lookup(dim: DataFrame, id_col: str, key_col: str, alias_id: str, alias_key: str) -> DataFrame:
    return _current(dim).select(F.col(id_col).alias(alias_id), F.col(key_col).alias(alias_key))


def classify_shipments(
    shipments: DataFrame,
    dossiers: DataFrame,
    lookups: Lookups,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Every shipment line with its dossier, resolved keys and the first rule it breaks."""
    step = stage_shipments(shipments, dossiers, as_of).withColumn("_name_key", lookup_name_key("Client"))
    step = lookup_join(step, customer_name_lookup(lookups.customers), ["_name_key"], ["_lk_name"], "left",
                       small_rows=lookups.size("customers"))
    step = step.withColumn("_eq_text", F.col("ID_Equipement").cast("string"))
    step = lookup_join(step, _id_lookup(lookups.equipment, "EquipmentID", "EquipmentKey", "_eq_id", "EquipmentKey"),
                       ["_eq_text"], ["_eq_id"], "left", small_rows=lookups.size("equipment"))
    step = step.withColumn("_ft_text", F.col("ID_Freight").cast("string"))
    step = lookup_join(step, _id_lookup(lookups.freight_types, "FreightTypeID", "FreightTypeKey", "_ft_id", "FreightTypeKey"),
                       ["_ft_text"], ["_ft_id"], "left", small_rows=lookups.size("freight_types"))
    step = step.withColumn("_o_text", F.col("ID_LieuChargement").cast("string"))
    step = step.withColumn("_d_text", F.col("ID_LieuLivraison").cast("string"))
    step = lookup_join(step, _id_lookup(lookups.locations, "LocationID", "LocationKey", "_o_id", "OriginLocationKey"),
                       ["_o_text"], ["_o_id"], "left", small_rows=lookups.size("locations"))
    step = lookup_join(step, _id_lookup(lookups.locations, "LocationID", "LocationKey", "_d_id", "DestinationLocationKey"),
                       ["_d_text"], ["_d_id"], "left", small_rows=lookups.size("locations"))
    reason = _first_failure(
        [
            ("null_id", F.col("ID").isNull()),
            ("bad_date", ~in_calendar("ShipmentDate")),
            ("unmatched_customer", F.col("CustomerKey").isNull()),
            ("unmatched_equipment", F.col("EquipmentKey").isNull()),
            ("unmatched_freight_type", F.col("FreightTypeKey").isNull()),
            ("unmatched_location", F.col("OriginLocationKey").isNull() | F.col("DestinationLocationKey").isNull()),
        ]
    )
    value = _rejected_value(
        {
            "bad_date": F.to_date("ShipmentDate"),
            "unmatched_customer": F.col("_name_key"),
            "unmatched_equipment": F.col("_eq_text"),
            "unmatched_freight_type": F.col("_ft_text"),
            "unmatched_location": F.when(F.col("OriginLocationKey").isNull(), F.col("_o_text")).otherwise(F.col("_d_text")),
        }
    )
    return step.withColumn("reason", reason).select(
        *SHIPMENT_SOURCE_COLUMNS,
        F.col("_name_key").alias("ClientKeyText"),
        "DateKey", "ShipmentDate", "DateDepart", "DateArrivee", "DateDepartReel", "DateArriveeReel", "ValMarchandise",
        "CustomerKey", "EquipmentKey", "FreightTypeKey", "OriginLocationKey", "DestinationLocationKey",
        "reason",
        value.alias("RejectedValue"),
    )


def _zero_if_missing(c: str) -> Column:
    return F.when(F.col(c).isNull() | F.isnan(c), F.lit(0.0)).otherwise(F.col(c))


def shipment_fact_rows(kept: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One fact row per shipment ID from kept classified lines (least line wins); ``repeated`` as in ``least_per_key``."""
    one = least_per_key(kept.drop("reason", "RejectedValue", "ClientKeyText"), ["ID"], shipment_dedup_order(), repeated=repeated)
    return one.select(
        F.col("ID").alias("ShipmentID"),
        "DateKey", "CustomerKey", "EquipmentKey", "FreightTypeKey", "OriginLocationKey", "DestinationLocationKey",
        "ShipmentDate",
        F.col("DateArrivee").alias("PlannedArrivalDate"),
        F.col("DateDepartReel").alias("ActualDepartureDate"),
        F.col("DateArriveeReel").alias("ActualArrivalDate"),
        _zero_if_missing("Poids").alias("TotalWeight"),
        _zero_if_missing("Volume").alias("TotalVolume"),
        F.coalesce("nbColis", F.lit(0)).cast("int").alias("TotalPackages"),
        _zero_if_missing("ValMarchandise").alias("ShipmentValue"),
        F.coalesce(calendar_days("DateDepart", "DateArriveeReel"), F.lit(0)).cast("int").alias("DurationDays"),
        F.col("DateArriveeReel").isNotNull().alias("IsDelivered"),
    )


def shipment_batch(classified: DataFrame) -> FactBatch:
    """Fact, rejects and reports from classified shipment lines."""
    kept = classified.where(F.col("reason").isNull())
    copies = cut_lineage(kept.groupBy("ID").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1"))
    duplicates = kept.join(broadcast_if_small(copies), "ID", "left_semi").select(*SHIPMENT_SOURCE_COLUMNS)
    fact = shipment_fact_rows(kept, copies)
    rejects = classified.where(F.col("reason").isNotNull()).select(*SHIPMENT_SOURCE_COLUMNS, "reason")
    unmatched_names = (
        classified.where(F.col("reason") == "unmatched_customer")
        .select(F.col("ClientKeyText").alias("CustomerName_norm"))
        .distinct()
    )
    date_rejects = classified.where(F.col("reason") == "bad_date").select(
        F.col("ID").alias("ShipmentID"), "ShipmentDate", "DateKey"
    )
    report = Q.evaluate(
        fact,
        "FactShipments",
        [Q.missing_columns_rule(fact, columns_of("FactShipments")), Q.duplicate_rule("ShipmentID", Q.CRITICAL)]
        + [Q.Rule(f"null_{c}", Q.WARNING, F.count_if(F.col(c).isNull())) for c in columns_of("FactShipments")],
    )
    counts = reject_count_table(classified, "FactShipments", SHIPMENT_REASONS, copies)
    return FactBatch("FactShipments", fact, rejects, counts, report, unmatched_names, duplicates, date_rejects)


# ---------------------------------------------------------------- invoices

# Purchase status labels as typed in the purchasing system, and their codes.
PURCHASE_STATUS_CODES = {"Validée": 1, "Payée": 2, "En attente": 3, "Annulée": 4}

DEFAULT_TERM_DAYS = 30

INVOICE_REASONS = [
    "deleted",
    "null_id",
    "bad_date",
    "unmatched_customer",
    "unmatched_supplier",
    "duplicate_id",
]


def stage_purchase_invoices(purchase_invoices: DataFrame) -> DataFrame:
    """Purchase invoices in the common invoice layout (deleted rows flagged, not dropped)."""
    return purchase_invoices.select(
        F.col("ID").alias("InvoiceID"),
        F.col("InvoiceDate").alias("SourceDate"),
        F.col("Supplier").alias("PartyName"),
        F.col("TotalTTCAmount").alias("TotalAmount"),
        F.col("TotalTaxAmount").alias("TaxAmount"),
        F.col("TotalNetAmount").alias("NetAmount"),
        F.col("Statut").alias("StatusText"),
        F.col("DueDate").alias("SourceDueDate"),
        F.col("ID_PaymentTerms").alias("SourceTermID"),
        F.lit("Purchase").alias("InvoiceType"),
        (F.coalesce("IsDeleted", F.lit(0)) != 0).alias("_deleted"),
    )


def stage_sales_invoices(sales_invoices: DataFrame) -> DataFrame:
    """Sales invoices in the common layout; total and net are both the total with tax."""
    return sales_invoices.select(
        F.col("ID").alias("InvoiceID"),
        F.col("DateFacture").alias("SourceDate"),
        F.col("RaisonSociale").alias("PartyName"),
        F.col("TotalTTC").alias("TotalAmount"),
        F.col("TotalTVA").alias("TaxAmount"),
        F.col("TotalTTC").alias("NetAmount"),
        F.col("ID_STATUS").cast("string").alias("StatusText"),
        F.col("EcheanceDate").alias("SourceDueDate"),
        F.col("ID_NATURE").alias("SourceTermID"),
        F.lit("Sales").alias("InvoiceType"),
        F.lit(False).alias("_deleted"),
    )


def stage_invoices(sales_invoices: DataFrame | None, purchase_invoices: DataFrame | None) -> DataFrame:
    """Purchases then sales, aligned by column name."""
    parts = []
    if purchase_invoices is not None:
        parts.append(stage_purchase_invoices(purchase_invoices))
    if sales_invoices is not None:
        parts.append(stage_sales_invoices(sales_invoices))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def decode_status(text: Column) -> Column:
    """Purchase labels to codes, integer text passes through, anything else 0."""
    label_map = F.create_map(*[x for k, v in PURCHASE_STATUS_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(label_map, text), text.try_cast("int"), F.lit(0)).cast("int")


def repaired_net(total: Column, tax: Column, net: Column) -> Column:
    """Net := total where tax and net are both 0 and total is not 0 (a null total counts as not 0)."""
    return F.when((tax == 0) & (net == 0) & ~total.eqNullSafe(F.lit(0.0)), total).otherwise(net)


def party_key_map(names: DataFrame, customers: DataFrame | None, suppliers: DataFrame | None) -> DataFrame:
    """(InvoiceType, PartyName, match_key, PartyKey) for distinct invoice party names.

    Sales names match current customers, purchase names current suppliers, on
    equal non-empty match keys; among namesakes the lowest key wins. Unmatched
    names keep a null PartyKey.
    """
    keyed = name_match_keys(names, "PartyName", "match_key")
    spark = names.sparkSession
    dim_keys = spark.createDataFrame([], "_type string, _k string, _key bigint")
    if customers is not None:
        cust = name_match_keys(_current(customers).select("CustomerKey", F.col("CustomerName").alias("_n")), "_n", "_k")
        dim_keys = dim_keys.unionByName(cust.select(F.lit("Sales").alias("_type"), "_k", F.col("CustomerKey").alias("_key")))
    if suppliers is not None:
        supp = name_match_keys(_current(suppliers).select("SupplierKey", F.col("SupplierName").alias("_n")), "_n", "_k")
        dim_keys = dim_keys.unionByName(supp.select(F.lit("Purchase").alias("_type"), "_k", F.col("SupplierKey").alias("_key")))
    best = dim_keys.where(F.col("_k") != "").groupBy("_type", "_k").agg(F.min("_key").alias("PartyKey"))
    cond = (keyed["InvoiceType"] == best["_type"]) & (keyed["match_key"] == best["_k"])
    return keyed.join(best, cond, "left").select("InvoiceType", "PartyName", "match_key", "PartyKey")


def classify_invoices(staged: DataFrame, lookups: Lookups) -> DataFrame:
    """Every staged invoice row, dated, matched, repaired and decoded, with the first rule it breaks."""
    dated = staged.withColumn("InvoiceDate", F.to_date("SourceDate").cast("timestamp_ntz")).withColumn(
        "DateKey", date_key("InvoiceDate")
    )
    names = dated.where(F.col("PartyName").isNotNull()).select("InvoiceType", "PartyName").distinct()
    key_map = party_key_map(names, lookups.customers, lookups.suppliers).select(
        F.col("InvoiceType").alias("_mt"), F.col("PartyName").alias("_mn"), "match_key", "PartyKey"
    )
    with_party = lookup_join(dated, key_map, ["InvoiceType", "PartyName"], ["_mt", "_mn"], "left")
    terms = _current(lookups.payment_terms).select(F.col("PaymentTermID").alias("_pt_id"), "PaymentTermKey", "PaymentDays")
    with_term = lookup_join(
        with_party.withColumn("_term_text", F.col("SourceTermID").cast("string")),
        terms, ["_term_text"], ["_pt_id"], "left", small_rows=lookups.size("payment_terms"),
    )
    is_sale = F.col("InvoiceType") == "Sales"
    reason = _first_failure(
        [
            ("deleted", F.col("_deleted")),
            ("null_id", is_sale & F.col("InvoiceID").isNull()),
            ("bad_date", ~in_calendar("InvoiceDate")),
            ("unmatched_customer", is_sale & F.col("PartyKey").isNull()),
            ("unmatched_supplier", ~is_sale & F.col("PartyKey").isNull()),
        ]
    )
    value = _rejected_value(
        {"bad_date": F.to_date("SourceDate"), "unmatched_customer": F.col("match_key"), "unmatched_supplier": F.col("match_key")}
    )
    return with_term.withColumn("reason", reason).select(
        "InvoiceID",
        "InvoiceDate",
        "DateKey",
        F.when(is_sale, F.col("PartyKey")).otherwise(F.lit(0)).cast("long").alias("CustomerKey"),
        F.when(is_sale, F.lit(0)).otherwise(F.col("PartyKey")).cast("long").alias("SupplierKey"),
        "TotalAmount",
        "TaxAmount",
        repaired_net(F.col("TotalAmount"), F.col("TaxAmount"), F.col("NetAmount")).alias("NetAmount"),
        decode_status(F.col("StatusText")).alias("PaymentStatus"),
        F.coalesce(
            F.col("SourceDueDate"),
            F.timestamp_add("DAY", F.coalesce("PaymentDays", F.lit(DEFAULT_TERM_DAYS)), F.col("InvoiceDate")),
        ).alias("PaymentDueDate"),
        F.coalesce("PaymentTermKey", F.lit(0)).cast("long").alias("PaymentTermKey"),
        "InvoiceType",
        "PartyName",
        "match_key",
        "SourceDate",
        F.col("NetAmount").alias("SourceNetAmount"),
        "StatusText",
        "SourceTermID",
        "reason",
        value.alias("RejectedValue"),
    )


def invoice_winner_order() -> list[Column]:
    """Latest date, then Purchase over Sales, then the greater total (nulls lose)."""
    return [
        *nulls_last_desc("InvoiceDate"),
        (F.col("InvoiceType") == "Purchase"),
        *nulls_last_desc("TotalAmount"),
    ]


def one_invoice_per_id(rows: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The winning row per InvoiceID (map-side combined ``max`` of a struct); ``repeated`` as in ``least_per_key``."""
    return least_per_key(
        rows.select(columns_of("FactInvoices")), ["InvoiceID"], invoice_winner_order(), largest=True, repeated=repeated
    ).select(columns_of("FactInvoices"))


def invoice_batch(classified: DataFrame) -> FactBatch:
    """Fact, rejects and reports from classified invoice rows."""
    kept = classified.where(F.col("reason").isNull())
    copies = cut_lineage(kept.groupBy("InvoiceID").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1"))
    fact = one_invoice_per_id(kept, copies)
    cols = columns_of("FactInvoices")
    repeated = kept.join(broadcast_if_small(copies), "InvoiceID", "left_semi")
    losers = (
        repeated.join(one_invoice_per_id(repeated, copies).select("InvoiceID", F.struct(*[F.col(c) for c in cols]).alias("_win")), "InvoiceID")
        .where(~F.struct(*[F.col(c) for c in cols]).eqNullSafe(F.col("_win")))
        .select(*cols)
    )
    rejects = classified.where(F.col("reason").isNotNull()).select(
        "InvoiceID", "InvoiceType", "PartyName", "TotalAmount", "TaxAmount", F.col("SourceNetAmount").alias("NetAmount"),
        "StatusText", "SourceDate", "reason",
    )
    unmatched_names = (
        classified.where(F.col("reason").isin("unmatched_customer", "unmatched_supplier"))
        .select("InvoiceType", "match_key")
        .distinct()
    )
    report = Q.evaluate(
        kept,
        "FactInvoices",
        [Q.Rule(f"null_{c}", Q.WARNING, F.count_if(F.col(c).isNull())) for c in cols]
        + [
            Q.duplicate_rule("InvoiceID", Q.WARNING, "surplus_duplicate_InvoiceID"),
            Q.Rule("term_key_0", Q.WARNING, F.count_if(F.col("PaymentTermKey") == 0)),
            Q.Rule(
                "sales_with_supplier_key",
                Q.WARNING,
                F.count_if((F.col("InvoiceType") == "Sales") & ~F.col("SupplierKey").eqNullSafe(F.lit(0))),
            ),
            Q.Rule(
                "purchases_with_customer_key",
                Q.WARNING,
                F.count_if((F.col("InvoiceType") == "Purchase") & ~F.col("CustomerKey").eqNullSafe(F.lit(0))),
            ),
        ],
    )
    counts = reject_count_table(classified, "FactInvoices", INVOICE_REASONS, copies)
    return FactBatch("FactInvoices", fact, rejects, counts, report, unmatched_names, losers)
