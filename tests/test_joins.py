"""One row per key out of many."""

from __future__ import annotations

from pyspark.sql import functions as F

from freightline.operators import facts as FX
from freightline.operators.joins import least_per_key, nulls_last_asc


def test_only_repeated_keys_are_compared(spark):
    rows = [(1, "b", 2), (1, "a", 3), (2, None, 1), (None, "d", 5), (None, "c", 6), (None, None, 7)]
    df = spark.createDataFrame(rows, "id long, name string, n int")
    kept = least_per_key(df, ["id"], nulls_last_asc("name"))
    assert {tuple(r) for r in kept.collect()} == {(1, "a", 3), (2, None, 1), (None, "c", 6)}
    assert "LeftAnti" in kept._jdf.queryExecution().optimizedPlan().toString()  # keys with one row pass by the aggregate
    most = least_per_key(df, ["id"], [df.n], largest=True)
    assert {tuple(r) for r in most.collect()} == {(1, "a", 3), (2, None, 1), (None, None, 7)}


def test_lines_are_not_shuffled_to_find_those_with_a_repeated_id(spark):
    names = [*FX.SHIPMENT_SOURCE_COLUMNS, "ShipmentDate", "DateArrivee", "DateDepart", "DateDepartReel", "DateArriveeReel", "ValMarchandise", "ClientKeyText"]
    names += ["DateKey", "CustomerKey", "EquipmentKey", "FreightTypeKey", "OriginLocationKey", "DestinationLocationKey", "reason", "RejectedValue"]
    types = {"ID": "long", "Client": "string", "ClientKeyText": "string", "reason": "string", "RejectedValue": "string"}
    kind = lambda c: types.get(c, "timestamp_ntz" if c.startswith("Date") and c != "DateKey" or c == "ShipmentDate" else "double")
    lines = spark.createDataFrame([(1, 2.0), (1, 1.0), (2, 5.0)], "ID long, Poids double")
    lines = lines.select(*[F.col(c) if c in lines.columns else F.lit(None).cast(kind(c)).alias(c) for c in names])
    batch = FX.shipment_batch(lines)
    assert sorted(r.Poids for r in batch.duplicates.collect()) == [1, 2]
    assert sorted((r.ShipmentID, r.TotalWeight) for r in batch.rows.collect()) == [(1, 1), (2, 5)]
    assert {r.reason: r.rows for r in batch.reject_counts.collect()}["duplicate_id"] == 1
    assert "hashpartitioning" not in batch.duplicates._jdf.queryExecution().executedPlan().toString()
