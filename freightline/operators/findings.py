"""Findings: the source values that loads reject or warn about, one row per value, so that they can be mended at the source.

Every function returns ``table_name, finding, value, rows``, where ``rows`` counts source rows. Null values of facts are ''.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.functions.text import name_match_keys, strip_unicode
from freightline.operators.dimensions import KNOWN_EQUIPMENT_TYPES, stage_customers, stage_suppliers
from freightline.operators.similar import nearest_keys

#: Findings about names that no partner has, and the role in which a partner was looked for.
UNMATCHED_ROLES = {"unmatched_customer": "customer", "unmatched_supplier": "supplier"}


def _counted(rows: DataFrame, table: str, finding: str | Column, value: Column) -> DataFrame:
    named = F.lit(finding) if isinstance(finding, str) else finding
    listed = rows.select(F.lit(table).alias("table_name"), named.alias("finding"), value.cast("string").alias("value"))
    return listed.groupBy("table_name", "finding", "value").agg(F.count(F.lit(1)).alias("rows"))


def party_code_findings(parties: DataFrame) -> DataFrame:
    """Clients and suppliers without a code, and codes that several of them use."""
    found = []
    for table, staged, code in (("DimCustomer", stage_customers(parties), "CodeClient"), ("DimSupplier", stage_suppliers(parties), "CodeSupplier")):
        coded = staged.select("ID", F.coalesce(F.upper(strip_unicode(code)), F.lit("")).alias("code"))
        found.append(_counted(coded.where("code = ''"), table, "missing_code", F.col("ID")))
        found.append(_counted(coded.where("code != ''"), table, "repeated_code", F.col("code")).where("rows > 1"))
    return reduce(DataFrame.unionByName, found)


def place_findings(places: DataFrame) -> DataFrame:
    """Place IDs that stand for several different places."""
    return _counted(places.distinct(), "DimLocation", "repeated_id", F.col("ID")).where("rows > 1")


def equipment_findings(equipment: DataFrame) -> DataFrame:
    """Equipment types outside the expected list, ignoring case; takes rows of the equipment dimension's load."""
    known = [t.lower() for t in KNOWN_EQUIPMENT_TYPES]
    return _counted(equipment.where(~F.lower("EquipmentType").isin(known)), "DimEquipment", "unexpected_type", F.col("EquipmentType"))


def fact_findings(classified: DataFrame, table: str) -> DataFrame:
    """Dates and references that kept rows out of a fact; takes its classified rows."""
    told = (F.col("reason") == "bad_date") | F.col("reason").startswith("unmatched_")
    return _counted(classified.where(told), table, F.col("reason"), F.coalesce("RejectedValue", F.lit("")))


def payment_term_findings(classified_invoices: DataFrame) -> DataFrame:
    """Payment terms of loaded invoices that are not known."""
    unknown = classified_invoices.where(F.col("reason").isNull() & (F.col("PaymentTermKey") == 0))
    return _counted(unknown, "FactInvoices", "unknown_term", F.coalesce(F.col("SourceTermID").cast("string"), F.lit("")))


def suggest_parties(findings: DataFrame, customers: DataFrame, suppliers: DataFrame, most: int = 3) -> DataFrame:
    """For each name that no partner has, the partners with the most similar name, ``most`` edits away at most.

    Names are compared by their match keys, so case, accents and punctuation make no difference; names without a key are left
    out. Among equally near keys the smallest wins.
    """
    roles = F.create_map(*[F.lit(x) for pair in UNMATCHED_ROLES.items() for x in pair])
    names = findings.where(F.col("finding").isin(*UNMATCHED_ROLES)).groupBy(roles[F.col("finding")].alias("role"), "value").agg(F.sum("rows").alias("rows"))
    unmatched = name_match_keys(names, "value").where("match_key != ''").groupBy("role", "match_key").agg(F.sum("rows").alias("rows"))
    parties = customers.where("IsCurrent").select(F.lit("customer").alias("role"), F.col("CustomerName").alias("name"), F.col("CustomerID").alias("party_id"))
    parties = parties.union(suppliers.where("IsCurrent").select(F.lit("supplier"), "SupplierName", "SupplierID"))
    known = name_match_keys(parties, "name").where("match_key != ''").groupBy("role", "match_key").agg(F.array_sort(F.collect_set("party_id")).alias("party_ids"))
    nearest = nearest_keys(unmatched.select("role", "match_key"), known.select("role", "match_key"), ["role"], "match_key", most)
    named = nearest.join(known.withColumnRenamed("match_key", "nearest"), ["role", "nearest"])
    return unmatched.join(named, ["role", "match_key"], "left").select("role", "match_key", "rows", F.col("nearest").alias("suggested_key"), "distance", "party_ids")
