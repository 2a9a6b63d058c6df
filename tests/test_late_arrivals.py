"""Alerts of late arrivals are the same in whatever order lines and dossiers come."""

from __future__ import annotations

from pyspark.sql import functions as F

from freightline.sources.readers import read_source
from freightline.sources.store import TableStore
from freightline.streaming import jobs


def test_alerts_do_not_depend_on_batches_order_or_replays(spark, tiny_dir, tmp_path):
    lines, dossiers = read_source(spark, tiny_dir, "shipments"), read_source(spark, tiny_dir, "dossiers")
    days = F.datediff(F.to_date("DateArriveeReel"), F.to_date("DateArrivee"))
    late = {r.ID: r.days for r in dossiers.select("ID", days.alias("days")).collect() if r.days is not None and r.days >= 1}
    want = sorted({(r.ID, r.ID_Dossier, late[r.ID_Dossier]) for r in lines.collect() if r.ID is not None and r.ID_Dossier in late})
    assert want

    def alerts(state: str) -> list[tuple]:
        store = TableStore(spark, str(tmp_path / "tables"))
        found = jobs.late_arrival_alerts(spark, str(tmp_path / "lines"), str(tmp_path / "dossiers"), store, str(tmp_path / state), max_files_per_trigger=1)
        return sorted((r.ShipmentID, r.DossierID, r.DeliveryVariance) for r in found.collect())

    early = F.col("ID") % 2 == 0
    lines.where(early).coalesce(1).write.parquet(str(tmp_path / "lines"))
    dossiers.where(~early).coalesce(1).write.parquet(str(tmp_path / "dossiers"))
    part = alerts("progress")
    assert set(part) < set(want)
    lines.where(~F.coalesce(early, F.lit(False))).coalesce(1).write.mode("append").parquet(str(tmp_path / "lines"))
    dossiers.where(early).coalesce(1).write.mode("append").parquet(str(tmp_path / "dossiers"))
    assert alerts("progress") == want  # goes on where it stopped
    assert alerts("lost") == want  # everything once more, as after lost progress
