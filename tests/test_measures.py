"""Chart tables, quality rules, null counts, cost ratios and features on small rows with known results."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightline.operators import analytics as A
from freightline.operators import dimensions as D
from freightline.operators import facts as FX
from freightline.operators import quality as Q
from freightline.sources.schemas import SOURCE_SCHEMAS


def numbers(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v double")


def violations(report):
    return {r.rule: r.violations for r in report.collect()}


def test_histogram_equals_numpy(spark):
    values = [float(v) for v in np.random.default_rng(3).normal(0, 5, 300)] + [0.0] * 40
    found = sorted(A.histogram(numbers(spark, [*values, None, float("nan")]), "v", 10).collect())
    counts, edges = np.histogram(values, 10)
    assert [r["count"] for r in found] == counts.tolist()
    assert np.allclose([r.bin_start for r in found] + [found[-1].bin_end], edges)
    same = A.histogram(numbers(spark, [4.0, 4.0]), "v", 4).collect()
    assert sum(r["count"] for r in same) == 2 and len(same) == 4
    assert A.histogram(numbers(spark, [None]), "v").isEmpty()


def test_density_equals_the_sum_of_kernels(spark):
    values = [1.0, 1.0, 2.0, 5.0, 9.0]
    found = sorted(A.density_curve(numbers(spark, [*values, None, float("nan")]), "v", 50).collect())
    width = np.std(values, ddof=1) * len(values) ** -0.2
    expected = [sum(math.exp(-((r.x - v) ** 2) / (2 * width**2)) for v in values) / (len(values) * width * math.sqrt(2 * math.pi)) for r in found]
    assert len(found) == 50 and found[0].x == 1.0 and found[-1].x == pytest.approx(9.0)
    assert np.allclose([r.density for r in found], expected)
    assert A.density_curve(numbers(spark, [3.0, 3.0]), "v").isEmpty()


def test_null_counts_take_nan_as_missing(spark):
    rows = spark.createDataFrame([(1, float("nan"), None), (None, 1.0, "x"), (None, None, "")], "a long, b double, `c.d` string")
    assert {(r.column_name, r.null_count, r["rows"]) for r in Q.null_counts(rows, "t").collect()} == {("a", 2, 3), ("b", 2, 3), ("c.d", 1, 3)}


def test_duplicate_and_repeated_keys(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    report = Q.evaluate(Q.with_key_counts(rows, "k"), "t", [Q.duplicate_rule("k", Q.WARNING), Q.repeated_rows_rule("k"), Q.null_rule("k", Q.WARNING)])
    assert violations(report) == {"duplicate_k": 3, "repeated_k": 5, "null_k": 2}
    with pytest.raises(Q.DataQualityError, match="null_k=2"):
        Q.enforce(Q.evaluate(rows, "t", [Q.null_rule("k")]))


def test_freight_cost_ratios_and_their_check(spark):
    rows = [(1, 100.0, 80.0), (2, 50.0, 0.0), (3, None, 10.0), (4, -5.0, 10.0)]
    ratios = Q.freight_cost_analysis(spark.createDataFrame(rows, "ShipmentID long, PlannedFreightCost double, ActualFreightCost double"))
    assert {r.ShipmentID: r.CostEfficiencyRatio for r in ratios.collect()} == {1: 1.25, 2: None, 3: None, 4: -0.5}
    found = violations(Q.freight_cost_check(ratios))
    assert found == {
        "null_PlannedFreightCost": 1, "null_ActualFreightCost": 0, "null_CostEfficiencyRatio": 2,
        "negative_planned_cost": 1, "negative_actual_cost": 0, "negative_efficiency_ratio": 1,
    }


def test_customer_rules_count_repeated_codes_and_set_empty_ones_aside(spark):
    fields = SOURCE_SCHEMAS["parties"]
    blank = spark.createDataFrame([], fields)
    told = spark.createDataFrame([(1, "c1", "acme"), (2, " C1 ", "acme two"), (3, "", "no code"), (4, "c2", None)], "ID long, CodeClient string, RaisonSociale string")
    told = told.withColumn("IsClient", F.lit(1).cast(blank.schema["IsClient"].dataType))
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in blank.schema if f.name not in told.columns]
    batch = D.customer_batch(told.select("*", *others).select(blank.columns))
    found = violations(batch.report)
    assert found["repeated_CustomerID"] == 2 and found["null_CustomerID"] == found["missing_columns"] == 0
    assert {(r.CustomerID, r.CustomerName) for r in batch.rows.collect()} == {("C1", "Acme Two"), ("C2", "Unknown")}
    assert [r.reason for r in batch.rejects.collect()] == ["null_or_empty_code"]


def test_lines_without_a_dossier_are_kept_and_spread(spark):
    lines = spark.range(500).select(F.col("id").alias("ID"), F.when(F.col("id") < 3, F.col("id")).alias("ID_Dossier"))
    names = ["DateArrivee", "DateDepartReel", "DateArriveeReel", "ValMarchandise", "ID_LieuChargement", "ID_LieuLivraison", "ID_Freight"]
    start = dt.datetime(2024, 5, 1)
    dossiers = spark.createDataFrame([(1, start), (2, start), (None, dt.datetime(1999, 1, 1))], "ID long, DateDepart timestamp_ntz")
    dossiers = dossiers.select("*", *[F.lit(None).cast("long").alias(n) for n in names])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        staged = FX.stage_shipments(lines, dossiers).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(staged) == 500
    assert {r.ID for r in staged if r.DateDepart is not None} == {1, 2}
    assert len({r.task for r in staged if r.ID_Dossier is None}) == 8
