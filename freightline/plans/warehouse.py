"""The warehouse: loads of the eight dimensions and two facts from a source folder.

``Warehouse(spark, source_dir, root)`` reads the operational tables from
``source_dir`` and keeps the star schema in the folder ``root``. Another source
folder, a later day's for example, can be loaded into the same root: keys and
history are kept. Without ``root`` each source folder has a warehouse of its
own under the session's warehouse root (see ``freightline.session``). ``load_<table>`` always runs the load (validate, merge or
append, write); ``table(name)`` returns the committed table and loads it first
only if it was never committed, which is what the analytics use.

Loads are idempotent: dimensions merge by business key (unchanged keys are left
alone), facts append only IDs not loaded yet, calendar and freight modes are
replaced. A build that stops part-way is finished by ``resume``, which skips
committed tables, so keys given before the stop are kept.

``refresh`` loads a later state of the sources into a filled warehouse. Its tables are published together at the end:
``published(name)`` shows the last complete state of every table, whatever a load has written since.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.functions.dates import DEFAULT_AS_OF
from freightline.operators import dimensions as D
from freightline.operators import facts as FX
from freightline.operators import findings as FD
from freightline.operators import history as H
from freightline.operators import quality as Q
from freightline.session import warehouse_root
from freightline.sources.readers import read_source
from freightline.sources.schemas import columns_of
from freightline.sources.store import TableStore

DIMENSIONS = (
    "DimCustomer",
    "DimSupplier",
    "DimProduct",
    "DimEquipment",
    "DimLocation",
    "DimFreightType",
    "DimPaymentTerm",
    "DimDate",
)
FACTS = ("FactShipments", "FactInvoices")
TABLES = DIMENSIONS + FACTS

SURROGATE_KEYS = {
    "DimCustomer": "CustomerKey",
    "DimSupplier": "SupplierKey",
    "DimProduct": "ProductKey",
    "DimEquipment": "EquipmentKey",
    "DimLocation": "LocationKey",
    "DimFreightType": "FreightTypeKey",
    "DimPaymentTerm": "PaymentTermKey",
}

#: What tells the rows of a table apart from one state to the next.
ROW_KEYS = SURROGATE_KEYS | {"DimFreightType": "FreightTypeID", "DimDate": "DateKey", "FactShipments": "ShipmentID", "FactInvoices": "InvoiceID"}


def warehouse_home(spark: SparkSession, source_dir: str) -> str:
    """The folder of a source folder's warehouse under the session's warehouse root."""
    readable = re.sub(r"[^A-Za-z0-9.]+", "_", source_dir).strip("_")[-80:]
    return f"{warehouse_root(spark)}/{readable}-{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:12]}"


class Warehouse:
    """The star schema in one root folder, fed from a source folder."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        root: str | None = None,
        as_of: dt.datetime = DEFAULT_AS_OF,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.root = root or warehouse_home(spark, source_dir)
        self.store = TableStore(spark, self.root)
        self.reports: dict[str, list] = {}

    # ------------------------------------------------------------ sources
    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    # ------------------------------------------------------------ reading
    def table(self, name: str) -> DataFrame:
        """Committed table ``name``; loaded first if it was never committed."""
        df = self.store.read(name)
        if df is None:
            self.load(name)
            df = self.store.read(name)
        return self._shape(name, df)

    def _shape(self, name: str, df: DataFrame) -> DataFrame:
        return df.select(columns_of(name)) if name in TABLES else df

    def state(self, *names: str) -> str:
        """The committed versions of tables, loaded first if need be; another text once one of them changes."""
        for name in names:
            self.table(name)
        return ",".join(f"{name}={self.store.commits(name)[-1]['version']}" for name in names)

    def derived(self, name: str, build, inputs: tuple[str, ...]) -> DataFrame:
        """Table ``name`` built from the tables ``inputs``; built anew when one of them has changed since."""
        state = self.state(*inputs)
        log = self.store.commits(name)
        if log and log[-1]["inputs"] == state:
            return self.store.read(name)
        return self.store.write_snapshot(name, build(), inputs=state)

    def rebuild(self, name: str, build, inputs: tuple[str, ...] = ()) -> DataFrame:
        """Build derived table ``name`` and commit it as a new snapshot."""
        return self.store.write_snapshot(name, build(), inputs=self.state(*inputs))

    def model_path(self, name: str, inputs: tuple[str, ...]) -> str:
        """Where the model fitted to the present state of ``inputs`` is kept."""
        return f"{self.root}/models/{name}/{self.state(*inputs).replace('=', '-').replace(',', '_')}"

    def _report(self, table: str, report: DataFrame) -> None:
        """Fail on a broken critical rule, and store what all rules found."""
        found = Q.enforce(report)
        self.reports[table] = found
        self.store.write_snapshot(f"reports/{table}_quality", self.spark.createDataFrame(found, report.schema))

    def side_table(self, name: str) -> DataFrame | None:
        """A reject or report table written by a load (None if never written)."""
        return self.store.read(name)

    def current_size(self, name: str) -> int | None:
        return self.store.row_count(name)

    # ------------------------------------------------------------ loads
    def load(self, name: str) -> DataFrame:
        return getattr(self, f"load_{name}")()

    def merge_batch(self, batch: D.DimensionBatch, as_of: dt.datetime) -> DataFrame:
        """Validate a cleaned dimension batch and merge it at ``as_of`` in one committed write."""
        return self._merge_dimension(batch, as_of)

    def upsert_invoices(self, sales_invoices: DataFrame | None, purchase_invoices: DataFrame | None) -> DataFrame:
        """Process an invoice batch as the load does and merge it into FactInvoices by InvoiceID.

        A stored invoice is replaced only when the incoming row wins the one-per-ID
        rule (later date, then purchase, then greater total), so merging a batch
        twice changes nothing and the merge of all batches equals one load of all rows.
        The new state is committed in one write; a failed merge leaves the fact as it was.
        """
        staged = FX.stage_invoices(sales_invoices, purchase_invoices)
        classified = self.store.write_snapshot("staging/FactInvoices", FX.classify_invoices(staged, self.lookups()))
        return self._merge_invoices(classified)

    def _merge_invoices(self, classified: DataFrame) -> DataFrame:
        incoming = classified.where(F.col("reason").isNull()).select(columns_of("FactInvoices"))
        current = self.store.read("FactInvoices")
        combined = incoming if current is None else current.select(columns_of("FactInvoices")).unionByName(incoming)
        merged = FX.one_invoice_per_id(combined)
        return self.store.write_snapshot("FactInvoices", merged.withColumn("year", F.year("InvoiceDate")), ["year"])

    def _merge_dimension(self, batch: D.DimensionBatch, as_of: dt.datetime | None = None) -> DataFrame:
        self._report(batch.table, batch.report)
        if batch.rejects is not None:
            self.store.write_snapshot(f"rejects/{batch.table}", batch.rejects)
        key = SURROGATE_KEYS[batch.table]
        current = self.store.read(batch.table)
        merged = H.merge_versions(
            current, batch.rows, batch.business_key, key, batch.compare_columns, as_of or self.as_of
        )
        return self.store.write_snapshot(batch.table, merged)

    def load_DimCustomer(self) -> DataFrame:
        return self._merge_dimension(D.customer_batch(self.source("parties"), self.as_of))

    def load_DimSupplier(self) -> DataFrame:
        return self._merge_dimension(D.supplier_batch(self.source("parties"), self.as_of))

    def load_DimProduct(self) -> DataFrame:
        return self._merge_dimension(D.product_batch(self.source("materials")))

    def load_DimEquipment(self) -> DataFrame:
        batch = D.equipment_batch(self.source("equipment"), self.source("operation_types"))
        merged = self._merge_dimension(batch)
        self.store.write_snapshot("reports/DimEquipment_unexpected_types", D.unexpected_equipment_types(batch.rows))
        return merged

    def load_DimLocation(self) -> DataFrame:
        return self._merge_dimension(D.location_batch(self.source("places")))

    def load_DimFreightType(self) -> DataFrame:
        batch = D.freight_type_batch(self.source("freight_types"))
        self._report(batch.table, batch.report)
        return self.store.write_snapshot(batch.table, H.replace_all(batch.rows, batch.business_key, "FreightTypeKey"))

    def load_DimPaymentTerm(self) -> DataFrame:
        batch = D.payment_term_batch(self.source("payment_terms"))
        self._report(batch.table, batch.report)
        self.store.write_snapshot(f"rejects/{batch.table}", batch.rejects)
        current = self.store.read(batch.table)
        nxt = H.append_new_keys(current, batch.rows, batch.business_key, "PaymentTermKey")
        return self.store.write_snapshot(batch.table, nxt)

    def load_DimDate(self) -> DataFrame:
        dim = D.date_dimension(self.spark)
        self._report("DimDate", D.date_report(dim))
        return self.store.write_snapshot("DimDate", dim)

    def lookups(self) -> FX.Lookups:
        names = {
            "customers": "DimCustomer",
            "suppliers": "DimSupplier",
            "equipment": "DimEquipment",
            "freight_types": "DimFreightType",
            "locations": "DimLocation",
            "payment_terms": "DimPaymentTerm",
        }
        frames = {k: self.table(v) for k, v in names.items()}
        sizes = {k: self.current_size(v) for k, v in names.items()}
        return FX.Lookups(**frames, sizes=sizes)

    def _keep_rejects(self, batch: FX.FactBatch) -> None:
        self._report(batch.table, batch.report)
        self.store.write_snapshot(f"rejects/{batch.table}", batch.rejects)
        self.store.write_snapshot(f"rejects/{batch.table}_unmatched_names", batch.unmatched_names)
        self.store.write_snapshot(f"rejects/{batch.table}_duplicates", batch.duplicates)
        self.store.write_snapshot(f"reports/{batch.table}_reject_counts", batch.reject_counts)
        if batch.date_rejects is not None:
            self.store.write_snapshot(f"rejects/{batch.table}_dates", batch.date_rejects)

    def _append_fact(self, batch: FX.FactBatch, id_col: str, date_col: str) -> DataFrame:
        self._keep_rejects(batch)
        current = self.store.read(batch.table)
        fresh = batch.rows if current is None else batch.rows.join(current.select(id_col), id_col, "left_anti")
        return self.store.append(batch.table, fresh.withColumn("year", F.year(date_col)), partition_by=["year"])

    def load_FactShipments(self) -> DataFrame:
        classified = FX.classify_shipments(self.source("shipments"), self.source("dossiers"), self.lookups(), self.as_of)
        staged = self.store.write_snapshot("staging/FactShipments", classified)
        return self._append_fact(FX.shipment_batch(staged), "ShipmentID", "ShipmentDate")

    def _stage_invoices(self) -> DataFrame:
        staged_rows = FX.stage_invoices(self.source("sales_invoices"), self.source("purchase_invoices"))
        return self.store.write_snapshot("staging/FactInvoices", FX.classify_invoices(staged_rows, self.lookups()))

    def load_FactInvoices(self) -> DataFrame:
        return self._append_fact(FX.invoice_batch(self._stage_invoices()), "InvoiceID", "InvoiceDate")

    def merge_FactInvoices(self) -> DataFrame:
        """Load the source's invoices like ``load``, but replace stored ones that were issued again."""
        staged = self._stage_invoices()
        self._keep_rejects(FX.invoice_batch(staged))
        return self._merge_invoices(staged)

    def findings(self) -> DataFrame:
        """The source values that the last loads rejected or warned about, kept as a table of the warehouse."""

        def build() -> DataFrame:
            shipments, invoices = (self.side_table(f"staging/{fact}") for fact in FACTS)
            return reduce(
                DataFrame.unionByName,
                [
                    FD.party_code_findings(self.source("parties")),
                    FD.place_findings(self.source("places")),
                    FD.equipment_findings(D.equipment_batch(self.source("equipment"), self.source("operation_types")).rows),
                    FD.fact_findings(shipments, "FactShipments"),
                    FD.fact_findings(invoices, "FactInvoices"),
                    FD.payment_term_findings(invoices),
                ],
            )

        return self.derived("reports/load_findings", build, ("DimCustomer", "DimSupplier", "DimLocation", "DimEquipment", *FACTS))

    # ------------------------------------------------------------ whole builds
    def table_counts(self) -> DataFrame:
        rows = [(name, int(self.store.row_count(name) or 0)) for name in TABLES]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    def build(self) -> DataFrame:
        """Load all dimensions, then both facts; one row per table with its row count."""
        for name in TABLES:
            self.load(name)
        self.store.publish(TABLES)
        return self.table_counts()

    def resume(self) -> DataFrame:
        """Finish a build that stopped part-way: load only tables never committed."""
        for name in TABLES:
            if not self.store.exists(name):
                self.load(name)
        self.store.publish(TABLES)
        return self.table_counts()

    def refresh(self) -> DataFrame:
        """Load the source's present state into the filled warehouse; one row per table with what has changed.

        Keys and history are kept: dimensions get new versions, shipments are added, invoices merged. Nothing is published
        before every table is loaded. Repeating a refresh changes nothing.
        """
        before = (self.store.states() or [{}])[-1]
        for name in TABLES:
            if name == "FactInvoices":
                self.merge_FactInvoices()
            else:
                self.load(name)
        after = self.store.publish(TABLES)
        rows = [(name, *self._change(name, before.get(name, 0), after[name])) for name in TABLES]
        return self.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, rows_expired bigint, rows_after bigint")

    def published(self, name: str, back: int = 0) -> DataFrame | None:
        """A table in the last published state, or ``back`` states earlier."""
        states = self.store.states()
        version = states[-1 - back].get(name) if len(states) > back else None
        return self._shape(name, self.store.read(name, version)) if version else None

    def _change(self, name: str, before: int, after: int) -> tuple[int, int, int, int]:
        """Rows before, added, expired and after, between two versions of a table."""
        rows_before, rows_after = (self.store.row_count(name, version) or 0 for version in (before, after))
        if set(self.store.visible_versions(name, before)) <= set(self.store.visible_versions(name, after)):
            return rows_before, rows_after - rows_before, 0, rows_after  # only batches were added
        current = F.col("IsCurrent") if name in SURROGATE_KEYS and "ExpiryDate" in columns_of(name) else F.lit(True)
        old, new = (self.store.read(name, v).select(ROW_KEYS[name], current.alias(c)) for v, c in ((before, "was"), (after, "is")))
        added, expired = new.join(old, ROW_KEYS[name], "left").agg(F.count_if(F.col("was").isNull()), F.count_if(F.col("was") & ~F.col("is"))).first()
        return rows_before, added, expired, rows_after
