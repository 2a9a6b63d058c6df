"""A warehouse that outlasts its source folder, and tables derived from it."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from freightline.functions.dates import ts_lit
from freightline.operators.dimensions import payment_term_batch
from freightline.plans.warehouse import Warehouse, warehouse_home


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def _materials(spark, folder, rows):
    """A made-up materials list in a source folder."""
    schema = "Code string, Nom string, TypeCode string, IsServices int, Stockable int, EtatVente int, EtatAchat int, IsFret int, LastModifiedOnDate timestamp_ntz"
    when = dt.datetime(2022, 1, 1)
    data = [(code, name, "T", 0, 1, 1, 1, 1, when) for code, name in rows]
    spark.createDataFrame(data, schema).write.parquet(f"{folder}/materials.parquet")
    return str(folder)


def test_a_later_source_folder_keeps_keys_and_history(spark, tmp_path, root):
    first = _materials(spark, tmp_path / "monday", [("A", "Axle"), ("B", "Belt")])
    later = _materials(spark, tmp_path / "tuesday", [("A", "Axle"), ("B", "Broad belt"), ("C", "Clamp")])
    Warehouse(spark, first, root, dt.datetime(2023, 1, 1)).load("DimProduct")
    before = {r.ProductID: r.ProductKey for r in Warehouse(spark, first, root).table("DimProduct").collect()}
    Warehouse(spark, later, root, dt.datetime(2024, 1, 1)).load("DimProduct")
    rows = Warehouse(spark, later, root).table("DimProduct").collect()
    assert len(rows) == 4 and len({r.ProductKey for r in rows}) == 4
    assert {r.ProductKey for r in rows if r.ProductID == "A"} == {before["A"]}
    old, new = sorted((r for r in rows if r.ProductID == "B"), key=lambda r: r.ProductKey)
    assert old.ProductKey == before["B"] and old.ExpiryDate.year < 2099 == new.ExpiryDate.year


def test_derived_tables_follow_their_inputs(spark, tmp_path, root):
    first = _materials(spark, tmp_path / "monday", [("A", "Axle")])
    later = _materials(spark, tmp_path / "tuesday", [("A", "Axle"), ("C", "Clamp")])
    count = lambda wh: wh.derived("n", lambda: wh.table("DimProduct").groupBy().count(), ("DimProduct",)).first()[0]
    wh = Warehouse(spark, first, root)
    assert count(wh) == 1
    written = len(wh.store.commits("n"))
    assert count(wh) == 1 and len(wh.store.commits("n")) == written
    after = Warehouse(spark, later, root)
    after.load("DimProduct")
    assert count(after) == 2


def test_load_findings_are_stored(spark, tiny_dir, root):
    wh = Warehouse(spark, tiny_dir, root)
    for name in ("DimEquipment", "DimPaymentTerm"):
        wh.load(name)
        assert wh.side_table(f"reports/{name}_quality").count() > 0
    assert wh.side_table("rejects/DimPaymentTerm").count() == wh.source("payment_terms").where("ID is null").count()
    assert wh.side_table("reports/DimEquipment_unexpected_types").columns == ["EquipmentType"]


def test_day_counts_that_are_not_numbers_give_zero(spark):
    typed = ["30.0", "15.7", " 60 ", "abc", "-5", None, "30d", "1e12", "NaN"]
    terms = spark.createDataFrame([(i, f"t{i}", x) for i, x in enumerate(typed)], "ID long, Designation string, NumOfDays string")
    days = {r.PaymentTermID: r.PaymentDays for r in payment_term_batch(terms).rows.collect()}
    assert [days[str(i)] for i in range(len(typed))] == [30, 15, 60, 0, -5, 0, 0, 0, 0]


def test_timestamps_do_not_move_with_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert spark.range(1).select(ts_lit(dt.datetime(2099, 12, 31)).cast("string")).first()[0] == "2099-12-31 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_refresh_adds_what_is_new_and_can_be_repeated(spark, tiny_dir, root):
    class FirstHalf(Warehouse):
        def source(self, name):
            rows = super().source(name)
            return rows.where("ID % 2 = 0") if name in ("parties", "equipment", "sales_invoices", "purchase_invoices") else rows

    FirstHalf(spark, tiny_dir, root).build()
    wh = Warehouse(spark, tiny_dir, root, dt.datetime(2027, 1, 1))
    keys = {r.CustomerID: r.CustomerKey for r in wh.table("DimCustomer").collect()}
    changed = {r.table_name: r for r in wh.refresh().collect()}
    assert all(r.rows_after == r.rows_before + r.rows_added for r in changed.values())
    assert changed["DimCustomer"].rows_added > 0 and changed["FactInvoices"].rows_added > 0 and changed["DimDate"].rows_added == 0
    now = {(r.CustomerID, r.CustomerKey) for r in wh.published("DimCustomer").collect()}
    assert set(keys.items()) <= now and wh.published("DimCustomer", back=1).count() == len(keys)
    again = Warehouse(spark, tiny_dir, root, dt.datetime(2027, 1, 1)).refresh().collect()
    assert all(r.rows_added == r.rows_expired == 0 for r in again)


def test_a_load_that_stops_half_way_shows_the_old_state(spark, tmp_path, root):
    first = _materials(spark, tmp_path / "monday", [("A", "Axle")])
    later = _materials(spark, tmp_path / "tuesday", [("A", "Axle"), ("C", "Clamp")])
    wh = Warehouse(spark, first, root)
    assert wh.published("DimProduct") is None
    wh.load("DimProduct")
    wh.store.publish(["DimProduct"])
    stopped = Warehouse(spark, later, root)
    with pytest.raises(Exception):
        stopped.refresh()  # the folder has no partners
    stopped.load("DimProduct")
    assert Warehouse(spark, later, root).published("DimProduct").count() == 1
    assert Warehouse(spark, later, root).table("DimProduct").count() == 2


def test_each_source_folder_has_its_own_warehouse(spark):
    folders = ["/data/2026-07/01", "/data/2026/07-01", "/data/2026_07_01", "/" + "x" * 300 + "a", "/" + "x" * 300 + "b"]
    assert len({warehouse_home(spark, f) for f in folders}) == len(folders)
    assert warehouse_home(spark, "/data/a/") == warehouse_home(spark, "/data/a")
