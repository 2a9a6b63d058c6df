"""Dimension builds: clean the staged source rows into one version per business key.

Each builder returns a ``DimensionBatch``: the cleaned rows (without surrogate
keys; those are given when the batch is merged into the stored table, see
``history``), the quarantined rows and the quality report of the batch.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.functions.dates import (
    DEFAULT_AS_OF,
    OPEN_EXPIRY,
    UNKNOWN_EFFECTIVE,
    date_key,
    ts_lit,
    weekday_monday1,
)
from freightline.functions.text import parse_decimal_text, strip_spaces, strip_unicode, title_case
from freightline.operators import quality as Q
from freightline.operators.ranking import keep_first, split_first


@dataclass
class DimensionBatch:
    """Cleaned rows of one dimension load, with what was set aside and the checks."""

    table: str
    business_key: str
    rows: DataFrame
    rejects: DataFrame | None
    report: DataFrame
    compare_columns: tuple[str, ...]


def _flag(c: str):
    """True iff the integer flag is non-null and non-zero."""
    return F.coalesce(F.col(c) != 0, F.lit(False))


def _current_stamp(effective):
    return [
        effective.alias("EffectiveDate"),
        ts_lit(OPEN_EXPIRY).alias("ExpiryDate"),
        F.lit(True).alias("IsCurrent"),
    ]


# ---------------------------------------------------------------- parties


def stage_customers(parties: DataFrame) -> DataFrame:
    """Partners flagged as clients."""
    return parties.where(F.col("IsClient") == 1)


def stage_suppliers(parties: DataFrame) -> DataFrame:
    """Partners flagged as suppliers (a partner may also be a client)."""
    return parties.where(F.col("IsSupplier") == 1)


def _party_order():
    """Latest modification first (nulls last), then the larger partner ID."""
    return [F.col("LastModifiedOnDate").desc_nulls_last(), F.col("ID").desc_nulls_last()]


def customer_batch(parties: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DimensionBatch:
    """Customer dimension rows: one version per cleaned client code.

    Codes are Unicode-stripped and upper-cased; a null or empty code is
    quarantined. The latest modified row wins (then the larger partner ID).
    """
    staged = stage_customers(parties).withColumn("CustomerID", F.upper(strip_unicode("CodeClient")))
    bad = F.col("CustomerID").isNull() | (F.col("CustomerID") == "")
    rejects = staged.where(bad).withColumn("reason", F.lit("null_or_empty_code"))
    good = staged.where(~bad)
    cleaned = good.select(
        "ID",
        "LastModifiedOnDate",
        "CustomerID",
        F.coalesce(title_case(strip_unicode("RaisonSociale")), F.lit("Unknown")).alias("CustomerName"),
        F.when(F.col("NatureSociete") == 0, "Indépendant").otherwise("Entreprise").alias("CustomerType"),
        F.when(F.col("NatureSociete") == 0, "B2C").otherwise("B2B").alias("CustomerCategory"),
        F.coalesce("ID_Pays", F.lit(0)).cast("int").alias("CustomerCountry"),
        F.coalesce(strip_unicode("Ville"), F.lit("")).alias("CustomerCity"),
        F.coalesce("ID_Departement", F.lit(0)).cast("int").alias("CustomerRegion"),
        F.when(_flag("IsClientRegulier"), "Regular").otherwise("Occasional").alias("CustomerSegment"),
        F.coalesce(F.col("Etat") == 1, F.lit(False)).alias("IsActive"),
    )
    report = Q.evaluate(
        Q.with_key_counts(cleaned, "CustomerID"),
        "DimCustomer",
        [
            Q.missing_columns_rule(cleaned, ["CustomerID", "CustomerName", "CustomerType", "CustomerCategory",
                                             "CustomerCountry", "CustomerCity", "CustomerRegion",
                                             "CustomerSegment", "IsActive", "LastModifiedOnDate"]),
            Q.null_rule("CustomerID"),
            Q.null_rule("CustomerName"),
            Q.null_rule("CustomerCountry"),
            Q.repeated_rows_rule("CustomerID", Q.WARNING),
        ],
    )
    one = keep_first(cleaned, ["CustomerID"], _party_order())
    rows = one.select(
        "CustomerID", "CustomerName", "CustomerType", "CustomerCategory", "CustomerCountry",
        "CustomerCity", "CustomerRegion", "CustomerSegment", "IsActive",
        *_current_stamp(F.coalesce("LastModifiedOnDate", ts_lit(as_of))),
    )
    return DimensionBatch(
        "DimCustomer", "CustomerID", rows, rejects, report,
        ("CustomerName", "CustomerType", "CustomerCategory", "CustomerCountry", "CustomerCity",
         "CustomerRegion", "CustomerSegment", "IsActive"),
    )


def supplier_batch(parties: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DimensionBatch:
    """Supplier dimension rows: one version per cleaned supplier code."""
    staged = stage_suppliers(parties).withColumn("SupplierID", F.upper(strip_unicode("CodeSupplier")))
    bad = F.col("SupplierID").isNull() | (F.col("SupplierID") == "")
    rejects = staged.where(bad).withColumn("reason", F.lit("null_or_empty_code"))
    cleaned = staged.where(~bad).select(
        "ID",
        "LastModifiedOnDate",
        "SupplierID",
        F.coalesce(title_case(strip_unicode("RaisonSociale")), F.lit("Unknown")).alias("SupplierName"),
        F.when(F.col("NatureSociete") == 0, "Independant").otherwise("Entreprise").alias("SupplierType"),
        F.coalesce("ID_Pays", F.lit(0)).cast("int").alias("SupplierCountry"),
        F.coalesce(strip_unicode("Ville"), F.lit("")).alias("SupplierCity"),
        F.coalesce("ID_Departement", F.lit(0)).cast("int").alias("SupplierRegion"),
        F.coalesce(F.col("Etat") == 1, F.lit(False)).alias("IsActive"),
    )
    report = Q.evaluate(
        Q.with_key_counts(cleaned, "SupplierID"),
        "DimSupplier",
        [
            Q.missing_columns_rule(cleaned, ["SupplierID", "SupplierName", "SupplierType", "SupplierCountry",
                                             "SupplierCity", "SupplierRegion", "IsActive", "LastModifiedOnDate"]),
            Q.null_rule("SupplierID"),
            Q.null_rule("SupplierName"),
            Q.null_rule("SupplierCountry"),
            Q.repeated_rows_rule("SupplierID", Q.WARNING),
        ],
    )
    one = keep_first(cleaned, ["SupplierID"], _party_order())
    rows = one.select(
        "SupplierID", "SupplierName", "SupplierType", "SupplierCountry", "SupplierCity",
        "SupplierRegion", "IsActive",
        *_current_stamp(F.coalesce("LastModifiedOnDate", ts_lit(as_of))),
    )
    return DimensionBatch(
        "DimSupplier", "SupplierID", rows, rejects, report,
        ("SupplierName", "SupplierType", "SupplierCountry", "SupplierCity", "SupplierRegion", "IsActive"),
    )


# ---------------------------------------------------------------- materials


def product_batch(materials: DataFrame) -> DimensionBatch:
    """Product dimension rows: one version per product code.

    The latest modified row wins, then the greater name, then the greater
    category (remaining columns break exact ties). A null name becomes '' and
    fails the load.
    """
    raw = materials.withColumn("ProductID", F.upper(strip_unicode("Code")))
    bad = F.col("ProductID").isNull() | (F.col("ProductID") == "")
    rejects = raw.where(bad).withColumn("reason", F.lit("null_or_blank_code"))
    staged = raw.where(~bad)
    order = [
        F.col("LastModifiedOnDate").desc_nulls_last(),
        F.col("Nom").desc_nulls_last(),
        F.col("TypeCode").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in ("IsServices", "Stockable", "EtatVente", "EtatAchat", "IsFret")],
    ]
    one = keep_first(staged, ["ProductID"], order)
    rows = one.select(
        "ProductID",
        title_case(F.coalesce(strip_spaces("Nom"), F.lit(""))).alias("ProductName"),
        F.coalesce("TypeCode", F.lit("Unknown")).alias("ProductCategory"),
        F.when(F.col("IsServices") == 1, "Service").otherwise("Goods").alias("ProductType"),
        _flag("Stockable").alias("IsStockable"),
        _flag("EtatVente").alias("IsActiveForSale"),
        _flag("EtatAchat").alias("IsActiveForPurchase"),
        _flag("IsFret").alias("IsActive"),
        *_current_stamp(F.col("LastModifiedOnDate")),
    )
    report = Q.evaluate(
        rows,
        "DimProduct",
        [
            Q.null_rule("ProductID"),
            Q.Rule("empty_ProductName", Q.CRITICAL, F.count_if(F.col("ProductName") == "")),
            Q.duplicate_rule("ProductID", Q.CRITICAL),
        ],
    )
    return DimensionBatch(
        "DimProduct", "ProductID", rows, rejects, report,
        ("ProductName", "ProductCategory", "ProductType", "IsStockable", "IsActiveForSale",
         "IsActiveForPurchase", "IsActive"),
    )


# ---------------------------------------------------------------- equipment

# Equipment types the business expects; anything else is reported (case ignored).
KNOWN_EQUIPMENT_TYPES = ("Camion", "Tracteur", "Remorque", "Semi-remorque", "Unknown")


def stage_equipment(equipment: DataFrame, operation_types: DataFrame) -> DataFrame:
    """Equipment with its operation type's designation (left join; types are a small fixed list)."""
    ops = operation_types.select(F.col("ID").alias("_op_id"), F.col("Designation").alias("OperationDesignation"))
    return equipment.join(F.broadcast(ops), equipment["ID_typeOp"] == ops["_op_id"], "left").drop("_op_id")


def equipment_batch(equipment: DataFrame, operation_types: DataFrame) -> DimensionBatch:
    staged = stage_equipment(equipment, operation_types)
    rows = staged.select(
        F.col("ID").cast("string").alias("EquipmentID"),
        F.coalesce(title_case(strip_unicode("Designation")), F.lit("Unknown")).alias("EquipmentType"),
        F.coalesce(title_case(strip_unicode("OperationDesignation")), F.lit("Unknown")).alias("OperationType"),
        _flag("IsActive").alias("IsActive"),
        *_current_stamp(F.coalesce("LastModifiedOnDate", ts_lit(UNKNOWN_EFFECTIVE))),
        F.col("LastModifiedOnDate").isNull().alias("_no_effective"),
    )
    known = [t.lower() for t in KNOWN_EQUIPMENT_TYPES]
    report = Q.evaluate(
        rows,
        "DimEquipment",
        [
            Q.missing_columns_rule(rows, ["EquipmentID", "EquipmentType", "OperationType", "IsActive", "EffectiveDate"]),
            Q.null_rule("EquipmentID"),
            Q.duplicate_rule("EquipmentID", Q.WARNING),
            Q.Rule("null_source_effective_date", Q.WARNING, F.count_if("_no_effective")),
            Q.Rule(
                "unexpected_equipment_types",
                Q.WARNING,
                F.count_distinct(F.when(~F.lower("EquipmentType").isin(known), F.col("EquipmentType"))),
            ),
        ],
    )
    return DimensionBatch(
        "DimEquipment", "EquipmentID", rows.drop("_no_effective"), None, report,
        ("EquipmentType", "OperationType", "IsActive"),
    )


def unexpected_equipment_types(dim_rows: DataFrame) -> DataFrame:
    """Distinct equipment types outside the expected list, ignoring case."""
    known = [t.lower() for t in KNOWN_EQUIPMENT_TYPES]
    return dim_rows.where(~F.lower("EquipmentType").isin(known)).select("EquipmentType").distinct()


# ---------------------------------------------------------------- places

# Source list of each place kind, and the precedence when lists share an ID
# (a higher number wins: city over airport over port).
LOCATION_TYPES = {"port": ("Port", 1), "airport": ("Airport", 2), "city": ("City", 3)}


def stage_locations(places: DataFrame) -> DataFrame:
    """The three place lists as one, exact repeats counted once, tagged with their type."""
    type_map = F.create_map(*[x for k, (name, _) in LOCATION_TYPES.items() for x in (F.lit(k), F.lit(name))])
    prec_map = F.create_map(*[x for k, (_, p) in LOCATION_TYPES.items() for x in (F.lit(k), F.lit(p))])
    return places.distinct().select(
        "ID",
        "Libelle",
        "CreatedOnDate",
        "Kind",
        F.try_element_at(type_map, F.col("Kind")).alias("LocationType"),
        F.coalesce(F.try_element_at(prec_map, F.col("Kind")), F.lit(0)).alias("_precedence"),
    )


def location_batch(places: DataFrame) -> DimensionBatch:
    staged = stage_locations(places).withColumn("LocationID", F.col("ID").cast("string"))
    order = [
        F.col("_precedence").desc(),
        F.col("CreatedOnDate").desc_nulls_last(),
        F.col("Libelle").desc_nulls_last(),
    ]
    winners, losers = split_first(staged, ["LocationID"], order)
    rows = winners.select(
        "LocationID",
        F.coalesce(title_case("Libelle"), F.lit("Unknown")).alias("LocationName"),
        F.coalesce("LocationType", F.lit("Unknown")).alias("LocationType"),
        F.lit(True).alias("IsActive"),
        *_current_stamp(F.coalesce("CreatedOnDate", ts_lit(UNKNOWN_EFFECTIVE))),
    )
    rejects = losers.select("ID", "Libelle", "CreatedOnDate", "Kind").withColumn("reason", F.lit("lost_to_precedence"))
    report = Q.evaluate(
        rows,
        "DimLocation",
        [
            Q.missing_columns_rule(rows, ["LocationID", "LocationName", "LocationType", "IsActive", "EffectiveDate"]),
            Q.null_rule("LocationID"),
            Q.null_rule("LocationName"),
        ],
    )
    return DimensionBatch(
        "DimLocation", "LocationID", rows, rejects, report, ("LocationName", "LocationType", "IsActive")
    )


# ---------------------------------------------------------------- small code lists


def freight_type_batch(freight_types: DataFrame) -> DimensionBatch:
    rows = freight_types.select(
        F.col("ID").cast("string").alias("FreightTypeID"),
        F.coalesce(title_case("Designation"), F.lit("Unknown")).alias("FreightTypeName"),
        F.lit(True).alias("IsActive"),
    )
    report = Q.evaluate(
        rows,
        "DimFreightType",
        [Q.null_rule("FreightTypeID"), Q.duplicate_rule("FreightTypeID", Q.WARNING)],
    )
    return DimensionBatch("DimFreightType", "FreightTypeID", rows, None, report, ("FreightTypeName", "IsActive"))


def payment_term_batch(payment_terms: DataFrame) -> DimensionBatch:
    staged = payment_terms.where(F.col("ID").isNotNull())
    rows = staged.select(
        F.col("ID").cast("string").alias("PaymentTermID"),
        strip_unicode("Designation").alias("PaymentTermName"),
        F.lit(True).alias("IsActive"),
        F.coalesce(parse_decimal_text("NumOfDays").try_cast("int"), F.lit(0)).alias("PaymentDays"),
    )
    report = Q.evaluate(
        rows,
        "DimPaymentTerm",
        [
            Q.missing_columns_rule(rows, ["PaymentTermID", "PaymentTermName", "PaymentDays"]),
            Q.duplicate_rule("PaymentTermID", Q.CRITICAL),
        ],
    )
    rejects = payment_terms.where(F.col("ID").isNull()).withColumn("reason", F.lit("null_id"))
    return DimensionBatch(
        "DimPaymentTerm", "PaymentTermID", rows, rejects, report, ("PaymentTermName", "IsActive", "PaymentDays")
    )


# ---------------------------------------------------------------- calendar


def date_dimension(spark: SparkSession, start: dt.date = dt.date(2000, 1, 1), end: dt.date = dt.date(2099, 12, 31)) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Day of week runs Monday 1 to Sunday 7, weekends are 6 and 7, seasons are
    meteorological (Dec-Feb winter) and the fiscal period is ``YYYY-Pmm``.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("Date")
    )
    m = F.month("Date")
    return days.select(
        "Date",
        date_key("Date").alias("DateKey"),
        F.dayofmonth("Date").alias("Day"),
        m.alias("Month"),
        F.year("Date").alias("Year"),
        F.quarter("Date").alias("Quarter"),
        weekday_monday1("Date").alias("DayOfWeek"),
        F.when(weekday_monday1("Date") >= 6, 1).otherwise(0).alias("IsWeekend"),
        F.lit(0).alias("IsHoliday"),
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .otherwise("Autumn")
        .alias("Season"),
        F.format_string("%d-P%02d", F.year("Date"), m).alias("FiscalPeriod"),
    )


def date_report(dim_date: DataFrame) -> DataFrame:
    return Q.evaluate(
        dim_date,
        "DimDate",
        [
            Q.Rule("empty_table", Q.CRITICAL, F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)),
            Q.duplicate_rule("DateKey", Q.CRITICAL),
            Q.null_rule("Date"),
        ],
    )
