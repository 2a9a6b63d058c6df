"""Declared schemas of the operational source tables and the warehouse tables.

Sources are read with these schemas instead of inferring them, so a changed
upstream type fails at the scan rather than deep inside a join.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def schema(spec: str) -> T.StructType:
    """Build a nullable StructType from ``name type, ...`` text (flat types only)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "parties": schema(
        "ID bigint, CodeClient string, CodeSupplier string, RaisonSociale string, "
        "NatureSociete int, ID_Pays int, Ville string, ID_Departement int, "
        "IsClientRegulier int, Etat int, IsClient int, IsSupplier int, "
        "CreatedOnDate timestamp_ntz, LastModifiedOnDate timestamp_ntz"
    ),
    "materials": schema(
        "Code string, Nom string, TypeCode string, IsServices int, Stockable int, "
        "EtatVente int, EtatAchat int, IsFret int, LastModifiedOnDate timestamp_ntz"
    ),
    "equipment": schema(
        "ID bigint, Designation string, ID_typeOp bigint, IsActive int, "
        "LastModifiedOnDate timestamp_ntz"
    ),
    "operation_types": schema("ID bigint, Designation string"),
    "freight_types": schema("ID bigint, Designation string"),
    "payment_terms": schema("ID bigint, Designation string, NumOfDays string"),
    "freight_costs": schema("ID_Shipment bigint, CoutPrevu double, CoutReel double, DateSaisie timestamp_ntz"),
    "delivery_ratings": schema("ID_Shipment bigint, Note int, DateAvis timestamp_ntz"),
    "places": schema("ID bigint, Libelle string, CreatedOnDate timestamp_ntz, Kind string"),
    "dossiers": schema(
        "ID bigint, DateDepart timestamp_ntz, DateArrivee timestamp_ntz, "
        "DateDepartReel timestamp_ntz, DateArriveeReel timestamp_ntz, "
        "ValMarchandise double, ID_LieuChargement bigint, ID_LieuLivraison bigint, "
        "ID_Freight bigint"
    ),
    "shipments": schema(
        "ID bigint, ID_Dossier bigint, Client string, ID_Equipement bigint, "
        "Poids double, Volume double, nbColis int"
    ),
    "sales_invoices": schema(
        "ID bigint, DateFacture timestamp_ntz, RaisonSociale string, TotalTTC double, "
        "TotalTVA double, ID_STATUS int, EcheanceDate timestamp_ntz, ID_NATURE bigint"
    ),
    "purchase_invoices": schema(
        "ID bigint, InvoiceDate timestamp_ntz, Supplier string, TotalTTCAmount double, "
        "TotalTaxAmount double, TotalNetAmount double, Statut string, DueDate timestamp_ntz, "
        "ID_PaymentTerms bigint, IsDeleted int"
    ),
}

#: Tables that only reports read, after the warehouse was loaded.
REPORT_TABLES = ("freight_costs", "delivery_ratings")
#: Tables that the warehouse is loaded from.
SOURCE_TABLES = tuple(name for name in SOURCE_SCHEMAS if name not in REPORT_TABLES)

_HISTORY = ", EffectiveDate timestamp_ntz, ExpiryDate timestamp_ntz, IsCurrent boolean"

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "DimCustomer": schema(
        "CustomerKey bigint, CustomerID string, CustomerName string, CustomerType string, "
        "CustomerCategory string, CustomerCountry int, CustomerCity string, "
        "CustomerRegion int, CustomerSegment string, IsActive boolean" + _HISTORY
    ),
    "DimSupplier": schema(
        "SupplierKey bigint, SupplierID string, SupplierName string, SupplierType string, "
        "SupplierCountry int, SupplierCity string, SupplierRegion int, IsActive boolean"
        + _HISTORY
    ),
    "DimProduct": schema(
        "ProductKey bigint, ProductID string, ProductName string, ProductCategory string, "
        "ProductType string, IsStockable boolean, IsActiveForSale boolean, "
        "IsActiveForPurchase boolean, IsActive boolean" + _HISTORY
    ),
    "DimEquipment": schema(
        "EquipmentKey bigint, EquipmentID string, EquipmentType string, "
        "OperationType string, IsActive boolean" + _HISTORY
    ),
    "DimLocation": schema(
        "LocationKey bigint, LocationID string, LocationName string, LocationType string, "
        "IsActive boolean" + _HISTORY
    ),
    "DimFreightType": schema(
        "FreightTypeKey bigint, FreightTypeID string, FreightTypeName string, IsActive boolean"
    ),
    "DimPaymentTerm": schema(
        "PaymentTermKey bigint, PaymentTermID string, PaymentTermName string, "
        "IsActive boolean, PaymentDays int"
    ),
    "DimDate": schema(
        "Date date, DateKey int, Day int, Month int, Year int, Quarter int, DayOfWeek int, "
        "IsWeekend int, IsHoliday int, Season string, FiscalPeriod string"
    ),
    "FactShipments": schema(
        "ShipmentID bigint, DateKey int, CustomerKey bigint, EquipmentKey bigint, "
        "FreightTypeKey bigint, OriginLocationKey bigint, DestinationLocationKey bigint, "
        "ShipmentDate timestamp_ntz, PlannedArrivalDate timestamp_ntz, "
        "ActualDepartureDate timestamp_ntz, ActualArrivalDate timestamp_ntz, "
        "TotalWeight double, TotalVolume double, TotalPackages int, ShipmentValue double, "
        "DurationDays int, IsDelivered boolean"
    ),
    "FactInvoices": schema(
        "InvoiceID bigint, InvoiceDate timestamp_ntz, DateKey int, CustomerKey bigint, "
        "SupplierKey bigint, TotalAmount double, TaxAmount double, NetAmount double, "
        "PaymentStatus int, PaymentDueDate timestamp_ntz, PaymentTermKey bigint, "
        "InvoiceType string"
    ),
}


def columns_of(table: str) -> list[str]:
    """Column names of a warehouse table, in their declared order."""
    return [f.name for f in WAREHOUSE_SCHEMAS[table].fields]
