"""Freight costs and delivery scores, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from freightline.operators import analytics as A
from freightline.operators import shipment_extras as X

DAY = dt.datetime(2025, 3, 4)
LATER = dt.datetime(2025, 3, 9)


def test_accrual_takes_the_latest_entry_and_the_ratio_of_the_mode(spark):
    shipments = spark.createDataFrame([(i, 1 if i < 6 else 2, DAY) for i in range(1, 8)], "ShipmentID long, FreightTypeKey long, ShipmentDate timestamp_ntz")
    modes = spark.createDataFrame([(1, "AIR"), (2, "SEA")], "FreightTypeKey long, FreightTypeID string")
    entries = [
        (1, 100.0, 90.0, DAY), (1, 100.0, 120.0, LATER), (1, 100.0, 110.0, LATER), (1, 100.0, 500.0, None),
        (2, 100.0, 180.0, DAY), (2, 100.0, 180.0, DAY),
        (3, 40.0, None, DAY), (4, float("nan"), None, DAY), (5, None, -7.0, None),
        (6, 30.0, None, DAY), (99, 1.0, 1.0, DAY), (None, 1.0, 1.0, DAY),
    ]
    costs = X.costs_of_shipments(shipments, spark.createDataFrame(entries, "ID_Shipment long, CoutPrevu double, CoutReel double, DateSaisie timestamp_ntz"))
    assert costs.count() == 7
    found = sorted(tuple(r) for r in X.freight_cost_accrual(shipments, modes, costs).collect())
    month = dt.date(2025, 3, 1)
    assert found == [("AIR", month, 5, 3, 293.0, 1, 60.0, 1), ("SEA", month, 2, 0, 0.0, 1, 30.0, 1)]


def test_satisfaction_joins_namesakes_and_sets_unusable_ratings_aside(spark):
    rows = [(1, 10, DAY, DAY), (2, 11, DAY, LATER), (3, 10, DAY, None), (4, 12, DAY, DAY), (5, None, DAY, DAY)]
    shipments = spark.createDataFrame(rows, "ShipmentID long, CustomerKey long, PlannedArrivalDate timestamp_ntz, ActualArrivalDate timestamp_ntz")
    customers = spark.createDataFrame([(10, "B", "Acme", True), (11, "A", "ACME", True), (12, "C", "Other", True)], "CustomerKey long, CustomerID string, CustomerName string, IsCurrent boolean")
    ratings = [(1, 2, DAY), (1, 4, LATER), (1, 5, LATER), (1, 1, None), (2, 1, DAY), (2, 1, DAY), (3, 3, None), (4, 0, DAY), (4, None, DAY), (9, 3, DAY), (None, 3, DAY)]
    scores, unusable = X.usable_ratings(spark.createDataFrame(ratings, "ID_Shipment long, Note int, DateAvis timestamp_ntz"), shipments)
    found = X.customer_satisfaction(shipments, A.shipment_performance(shipments, scores), customers)
    assert [tuple(r) for r in found.collect()] == [("A", 3, 3, 3.0, 5.0, 1.0)]
    assert sorted(r.reason for r in unusable.collect()) == ["score_out_of_range"] * 2 + ["unknown_shipment"] * 2
