"""Streams give the same result whatever the batches are."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from freightline.plans.warehouse import Warehouse
from freightline.sources.readers import read_source
from freightline.sources.store import TableStore
from freightline.streaming import jobs


@pytest.fixture(scope="module")
def files(spark, tiny_dir, tmp_path_factory):
    """The shipment lines in five files; one file holds them all in the other folder."""
    base = tmp_path_factory.mktemp("stream")
    lines = read_source(spark, tiny_dir, "shipments")
    lines.repartition(5, F.rand(1)).write.parquet(str(base / "five"))
    lines.coalesce(1).write.parquet(str(base / "one"))
    for name in ("sales_invoices", "parties"):
        rows = read_source(spark, tiny_dir, name)
        rows.repartition(5, F.rand(1)).write.parquet(str(base / name / "five"))
        rows.coalesce(1).write.parquet(str(base / name / "one"))
    return base


def _lanes(spark, tiny_dir, folder, store, checkpoint, per_batch=None):
    dossiers = read_source(spark, tiny_dir, "dossiers")
    found = jobs.lane_volume_stream(spark, str(folder), dossiers, store, checkpoint, per_batch)
    return sorted((r.origin_place, r.destination_place, r.shipment_count, round(r.total_weight, 4)) for r in found.collect())


def test_lane_volumes_do_not_depend_on_batches_or_restarts(spark, tiny_dir, files, tmp_path):
    whole = _lanes(spark, tiny_dir, files / "one", TableStore(spark, str(tmp_path / "a")), str(tmp_path / "ca"))
    store, checkpoint = TableStore(spark, str(tmp_path / "b")), str(tmp_path / "cb")
    assert _lanes(spark, tiny_dir, files / "five", store, checkpoint, 2) == whole
    assert _lanes(spark, tiny_dir, files / "five", TableStore(spark, str(tmp_path / "b")), checkpoint, 2) == whole  # nothing new
    assert os.path.isdir(checkpoint)
    # every file once more, as after a lost checkpoint
    assert _lanes(spark, tiny_dir, files / "five", TableStore(spark, str(tmp_path / "b")), str(tmp_path / "cc"), 3) == whole


def _shipments(spark, tiny_dir, base, parts, store, checkpoint, per_batch):
    return jobs.shipments_dedup_stream(spark, str(base / parts), store, checkpoint, per_batch)


def _days(spark, tiny_dir, base, parts, store, checkpoint, per_batch):
    return jobs.daily_shipments_stream(spark, str(base / parts), read_source(spark, tiny_dir, "dossiers"), store, checkpoint, per_batch)


def _invoices(spark, tiny_dir, base, parts, store, checkpoint, per_batch):
    lookups = Warehouse(spark, tiny_dir).lookups()
    return jobs.invoices_stream_upsert(spark, str(base / "sales_invoices" / parts), lookups, store, checkpoint, per_batch)


def _customers(spark, tiny_dir, base, parts, store, checkpoint, per_batch):
    found = jobs.customer_changes_stream(spark, str(base / "parties" / parts), store, checkpoint, max_files_per_trigger=per_batch)
    return found.drop("CustomerKey")  # keys are given in the order of arrival


@pytest.mark.parametrize("stream", [_shipments, _days, _invoices, _customers])
def test_streams_do_not_depend_on_batches_restarts_or_replays(spark, tiny_dir, files, tmp_path, stream):
    def run(parts, table, checkpoint, per_batch=None):
        store = TableStore(spark, str(tmp_path / table))
        return sorted(map(str, stream(spark, tiny_dir, files, parts, store, str(tmp_path / checkpoint), per_batch).collect()))

    whole = run("one", "a", "ca")
    assert whole
    assert run("five", "b", "cb", 3) == whole
    assert run("five", "b", "cb", 3) == whole  # started again, nothing new
    assert run("five", "b", "cc", 3) == whole  # every file once more, as after a lost checkpoint
