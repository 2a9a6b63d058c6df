"""Operators on small rows built by the test, odd rows included."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from freightline.operators import analytics as A
from freightline.operators import dimensions as D
from freightline.operators import facts as FX
from freightline.operators import history as H
from freightline.operators.ranking import global_rank, rank_quartile


def test_quartiles_of_ranks(spark):
    df = spark.range(1, 7).select(F.col("id").alias("r"))
    got = [r[0] for r in df.select(rank_quartile(F.col("r"), F.lit(6))).orderBy("r").collect()]
    assert got == [1, 1, 2, 3, 4, 4]
    for n in (1, 2, 5, 7, 10, 23):
        ranks = list(range(1, n + 1))
        expected = [1] if n == 1 else list(pd.qcut(ranks, 4, labels=[1, 2, 3, 4]).astype(int))
        d = spark.createDataFrame([(r,) for r in ranks], "r long")
        got = [r[0] for r in d.orderBy("r").select(rank_quartile(F.col("r"), F.lit(n))).collect()]
        assert got == expected, n


def test_global_rank_is_dense_and_ordered(spark):
    rows = [(i % 3, f"c{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "v long, k string").repartition(7)
    ranked = global_rank(df, [F.col("v"), F.col("k")], "rank").orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 201))
    assert [(r["v"], r["k"]) for r in ranked] == sorted(rows)


def test_net_repair_and_status_decoding(spark):
    rows = [(100.0, 0.0, 0.0), (100.0, 5.0, 0.0), (None, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "t double, x double, n double")
    got = [r[0] for r in df.select(FX.repaired_net(F.col("t"), F.col("x"), F.col("n"))).collect()]
    assert got == [100.0, 0.0, None]
    statuses = spark.createDataFrame([("Payée",), ("7",), ("Brouillon",), (None,), ("payée",)], "s string")
    got = [r[0] for r in statuses.select(FX.decode_status(F.col("s"))).collect()]
    assert got == [2, 7, 0, 0, 0]


def test_calendar_days(spark):
    dim = D.date_dimension(spark, dt.date(2023, 12, 31), dt.date(2024, 2, 29))
    rows = {r["DateKey"]: r for r in dim.collect()}
    leap, eve = rows[20240229], rows[20231231]
    assert (leap["DayOfWeek"], leap["Season"], leap["FiscalPeriod"], leap["IsWeekend"]) == (4, "Winter", "2024-P02", 0)
    assert (eve["DayOfWeek"], eve["IsWeekend"]) == (7, 1)
    assert len(rows) == 61


PARTIES = (
    "ID bigint, CodeClient string, CodeSupplier string, RaisonSociale string, NatureSociete int, ID_Pays int, "
    "Ville string, ID_Departement int, IsClientRegulier int, Etat int, IsClient int, IsSupplier int, "
    "CreatedOnDate timestamp_ntz, LastModifiedOnDate timestamp_ntz"
)


def test_customer_batch_cleans_and_keeps_latest(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    rows = [
        (1, "c1\t", None, "acme  nord", None, None, None, None, None, 1, 1, 0, t1, t1),
        (2, "C1", None, "ACME NORD", 0, 3, " Lyon ", 7, 1, 1, 1, 0, t1, t2),
        (3, None, None, "nobody", 1, 1, "x", 1, 0, 1, 1, 0, t1, t1),
        (4, "  ", None, None, 1, 1, "x", 1, 0, 0, 1, 0, t1, None),
    ]
    batch = D.customer_batch(spark.createDataFrame(rows, PARTIES))
    got = batch.rows.collect()
    assert len(got) == 1
    row = got[0]
    assert (row["CustomerID"], row["CustomerName"], row["CustomerType"], row["CustomerCity"]) == (
        "C1", "Acme Nord", "Indépendant", "Lyon"
    )
    assert row["EffectiveDate"] == t2 and row["CustomerSegment"] == "Regular"
    assert batch.rejects.count() == 2


def test_history_merge_expires_inserts_and_is_idempotent(spark):
    schema = "K string, A string, EffectiveDate timestamp_ntz, ExpiryDate timestamp_ntz, IsCurrent boolean"
    t0, end = dt.datetime(2020, 1, 1), dt.datetime(2099, 12, 31)
    first = spark.createDataFrame([("a", "1", t0, end, True), ("b", "1", t0, end, True), ("c", "1", t0, end, True)], schema)
    state = H.merge_versions(None, first, "K", "Key", ["A"], dt.datetime(2023, 1, 1))
    second = spark.createDataFrame([("a", "1", t0, end, True), ("b", "2", t0, end, True), ("d", "1", t0, end, True)], schema)
    as_of = dt.datetime(2026, 7, 1)
    state2 = H.merge_versions(state, second, "K", "Key", ["A"], as_of).cache()
    rows = state2.collect()
    assert len(rows) == 5
    current = {r["K"]: r for r in rows if r["IsCurrent"]}
    assert set(current) == {"a", "b", "c", "d"} and current["b"]["A"] == "2"
    expired = [r for r in rows if not r["IsCurrent"]]
    assert len(expired) == 1 and expired[0]["K"] == "b" and expired[0]["ExpiryDate"] == as_of
    keys_before = {r["K"]: r["Key"] for r in state.collect()}
    assert all(current[k]["Key"] == keys_before[k] for k in ("a", "c"))
    again = H.merge_versions(state2, second, "K", "Key", ["A"], as_of).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_monthly_revenue_ranks_without_sorting_a_month_in_one_task(spark):
    invoices = spark.range(0, 600, 1, 3).select(
        (F.col("id") % 97).alias("CustomerKey"), F.lit("Sales").alias("InvoiceType"),
        F.make_date(F.lit(2024), (F.col("id") % 3 + 1).cast("int"), F.lit(5)).alias("InvoiceDate"), (F.col("id") % 4 * 10.0).alias("NetAmount"),
    )
    customers = spark.range(1, 97).select(F.col("id").alias("CustomerKey"), F.col("id").alias("CustomerID"))
    result = A.customer_monthly_revenue(invoices, customers)
    assert "rank(" not in result._jdf.queryExecution().optimizedPlan().toString()
    got = result.toPandas()
    assert len(got) == 97 * 3 and got["month_rank"].duplicated().any()
    assert (got.groupby("month")["revenue"].rank(method="min", ascending=False) == got["month_rank"]).all()
