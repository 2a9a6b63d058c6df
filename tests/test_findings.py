"""What loads reject, suggestions for unmatched names, and revenue by the customer's state at the time."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from freightline.operators.analytics import revenue_by_segment_as_invoiced
from freightline.operators.findings import party_code_findings, place_findings, suggest_parties
from freightline.operators.history import as_of_join
from freightline.plans import warehouse_jobs as W
from freightline.plans.warehouse import Warehouse


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_findings_add_up_to_the_reject_counts(spark, tiny_dir):
    found = W.load_findings(spark, tiny_dir)
    assert found.columns == ["table_name", "finding", "value", "rows"]
    assert found.groupBy("table_name", "finding", "value").count().where("count > 1").isEmpty()
    told = found.where("finding = 'bad_date' or finding like 'unmatched%'").groupBy("table_name", "finding").agg(F.sum("rows"))
    counts = {(r[0], r[1]): r[2] for r in W.reject_counts(spark, tiny_dir).collect() if r[2] and (r[1] == "bad_date" or r[1].startswith("unmatched"))}
    assert {(r[0], r[1]): r[2] for r in told.collect()} == counts
    # the list is a table of the warehouse, so another session finds it
    assert Warehouse(spark, tiny_dir).side_table("reports/load_findings").count() == found.count()


def test_codes_and_places_to_mend(spark):
    rows = [(1, " a1 ", None, 1, 0), (2, "A1", "S", 1, 1), (3, " ", "s", 1, 1), (4, None, "", 0, 1), (5, None, None, 0, 0)]
    parties = spark.createDataFrame(rows, "ID long, CodeClient string, CodeSupplier string, IsClient int, IsSupplier int")
    assert {tuple(r) for r in party_code_findings(parties).collect()} == {
        ("DimCustomer", "missing_code", "3", 1), ("DimCustomer", "repeated_code", "A1", 2),
        ("DimSupplier", "missing_code", "4", 1), ("DimSupplier", "repeated_code", "S", 2),
    }
    places = spark.createDataFrame([(1, "Oslo"), (1, "Oslo"), (1, "Bergen"), (2, "Rome")], "ID long, Libelle string")
    assert [tuple(r) for r in place_findings(places).collect()] == [("DimLocation", "repeated_id", "1", 2)]


def test_case_accents_and_marks_do_not_change_a_suggestion(spark):
    findings = spark.createDataFrame(
        [("F", "unmatched_customer", n, 2) for n in ("société nord", "SOCIETE  NORD.", "nrod sa", "entirely other")] + [("F", "bad_date", "nord sa", 1), ("F", "unmatched_customer", "", 5)],
        "table_name string, finding string, value string, rows long",
    )
    customers = spark.createDataFrame([("C2", "Sociéte Nordd", True), ("C1", "societe nordd", True), ("C3", "Societe Nord", False), ("C4", "Nord SA", True)], "CustomerID string, CustomerName string, IsCurrent boolean")
    suppliers = spark.createDataFrame([("S1", "Societe Nord", True)], "SupplierID string, SupplierName string, IsCurrent boolean")
    assert {tuple(r)[1:] if r.party_ids is None else (*r[1:5], tuple(r.party_ids)) for r in suggest_parties(findings, customers, suppliers).collect()} == {
        ("societe nord", 4, "societe nordd", 1, ("C1", "C2")), ("nrod sa", 2, "nord sa", 2, ("C4",)), ("entirely other", 2, None, None, None),
    }


def test_as_of_join_takes_the_version_in_force(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = spark.createDataFrame([("a", day(1)), ("a", day(5)), ("a", day(6)), ("b", day(1)), (None, day(1))], "id string, at timestamp_ntz")
    versions = spark.createDataFrame([("a", day(5), "new"), ("a", day(3), "old")], "id string, since timestamp_ntz, state string")
    found = as_of_join(rows, versions, "id", "at", "since", ["state"]).collect()
    assert sorted((r.id or "", r.at.day, r.state) for r in found) == [("", 1, None), ("a", 1, "old"), ("a", 5, "new"), ("a", 6, "new"), ("b", 1, None)]


def test_a_later_segment_leaves_earlier_years_alone(spark):
    invoices = spark.createDataFrame(
        [("Sales", 1, dt.datetime(2022, 5, 1), 10.0), ("Sales", 1, dt.datetime(2024, 5, 1), None), ("Sales", 2, dt.datetime(2024, 5, 1), 5.0), ("Purchase", 0, dt.datetime(2024, 5, 1), 99.0)],
        "InvoiceType string, CustomerKey long, InvoiceDate timestamp_ntz, NetAmount double",
    )
    customers = spark.createDataFrame([(1, "C1", "Nord SA", True), (2, "C2", "NORD, S.A.", True), (3, "C3", "nord sa", True)], "CustomerKey long, CustomerID string, CustomerName string, IsCurrent boolean")
    history = [("C1", dt.datetime(2021, 1, 1), "Occasional", "B2B")]
    history += [("C2", dt.datetime(2021, 1, 1), "Regular", "B2C")]
    schema = "CustomerID string, EffectiveDate timestamp_ntz, CustomerSegment string, CustomerCategory string"
    result = lambda rows: {tuple(r) for r in revenue_by_segment_as_invoiced(invoices, customers, spark.createDataFrame(rows, schema)).collect()}
    first = result(history)
    later = result([*history, ("C1", dt.datetime(2024, 1, 1), "Regular", "B2B")])
    assert (2022, "Occasional", "B2B", 1, 1, 10.0) in first & later
    assert {r for r in later if r[0] == 2024} == {(2024, "Regular", "B2B", 1, 1, 0.0), (2024, "Regular", "B2C", 1, 1, 5.0)}
