"""Reference SQL for DuckDB, stating what the warehouse and report jobs return.

Every constant is one self-contained query over the source tables (registered
as views under their own names: ``parties``, ``shipments``, ...). They are the
independent statement the tests compare the Spark jobs with. Surrogate keys are
the rank of the business key, as the loads assign them on a fresh warehouse.

DuckDB has no Unicode NFKD function; ``strip_accents`` plus mapping the Unicode
space separators to a space gives the same match keys for Latin accents, white
space and other scripts (which are deleted either way).
"""

from __future__ import annotations

# Unicode white space as Python's str.isspace() defines it (RE2 syntax).
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), lambda t: upper(left(t, 1)) || lower(substr(t, 2))), '') END"
    )


def _match_key(x: str) -> str:
    spaced = f"regexp_replace({_strip(x)}, '[\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]', ' ', 'g')"
    ascii_only = f"regexp_replace(strip_accents({spaced}), '[^\\x{{00}}-\\x{{7f}}]', '', 'g')"
    no_punct = f"regexp_replace({ascii_only}, '[^A-Za-z0-9_\\s\\x{{0b}}\\x{{1c}}-\\x{{1f}}]', ' ', 'g')"
    collapsed = f"regexp_replace({no_punct}, '[\\s\\x{{0b}}\\x{{1c}}-\\x{{1f}}]+', ' ', 'g')"
    return f"trim(lower({collapsed}), ' ')"


def _date_key(x: str) -> str:
    return f"CAST(year({x}) * 10000 + month({x}) * 100 + day({x}) AS INTEGER)"


def _money_sum(x: str) -> str:
    return f"CAST(sum(coalesce(TRY_CAST({x} AS DECIMAL(38,10)), 0)) AS DOUBLE)"


AS_OF = "TIMESTAMP '2026-07-01 00:00:00'"
OPEN_EXPIRY = "TIMESTAMP '2099-12-31 00:00:00'"
EPOCH_1900 = "TIMESTAMP '1900-01-01 00:00:00'"

DIM_CUSTOMER_CTE = f"""
customer_rows AS (
  SELECT *, upper({_strip('CodeClient')}) AS CustomerID FROM parties WHERE IsClient = 1
),
customer_one AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID
                               ORDER BY LastModifiedOnDate DESC NULLS LAST, ID DESC NULLS LAST) AS rn
  FROM customer_rows WHERE CustomerID IS NOT NULL AND CustomerID <> ''
),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY CustomerID) AS CustomerKey,
         CustomerID,
         coalesce({_title(_strip('RaisonSociale'))}, 'Unknown') AS CustomerName,
         CASE WHEN NatureSociete = 0 THEN 'Indépendant' ELSE 'Entreprise' END AS CustomerType,
         CASE WHEN NatureSociete = 0 THEN 'B2C' ELSE 'B2B' END AS CustomerCategory,
         CAST(coalesce(ID_Pays, 0) AS INTEGER) AS CustomerCountry,
         coalesce({_strip('Ville')}, '') AS CustomerCity,
         CAST(coalesce(ID_Departement, 0) AS INTEGER) AS CustomerRegion,
         CASE WHEN coalesce(IsClientRegulier <> 0, false) THEN 'Regular' ELSE 'Occasional' END AS CustomerSegment,
         coalesce(Etat = 1, false) AS IsActive,
         coalesce(LastModifiedOnDate, {AS_OF}) AS EffectiveDate,
         {OPEN_EXPIRY} AS ExpiryDate,
         true AS IsCurrent
  FROM customer_one WHERE rn = 1
)"""

DIM_SUPPLIER_CTE = f"""
supplier_rows AS (
  SELECT *, upper({_strip('CodeSupplier')}) AS SupplierID FROM parties WHERE IsSupplier = 1
),
supplier_one AS (
  SELECT *, row_number() OVER (PARTITION BY SupplierID
                               ORDER BY LastModifiedOnDate DESC NULLS LAST, ID DESC NULLS LAST) AS rn
  FROM supplier_rows WHERE SupplierID IS NOT NULL AND SupplierID <> ''
),
dim_supplier AS (
  SELECT row_number() OVER (ORDER BY SupplierID) AS SupplierKey,
         SupplierID,
         coalesce({_title(_strip('RaisonSociale'))}, 'Unknown') AS SupplierName,
         CASE WHEN NatureSociete = 0 THEN 'Independant' ELSE 'Entreprise' END AS SupplierType,
         CAST(coalesce(ID_Pays, 0) AS INTEGER) AS SupplierCountry,
         coalesce({_strip('Ville')}, '') AS SupplierCity,
         CAST(coalesce(ID_Departement, 0) AS INTEGER) AS SupplierRegion,
         coalesce(Etat = 1, false) AS IsActive,
         coalesce(LastModifiedOnDate, {AS_OF}) AS EffectiveDate,
         {OPEN_EXPIRY} AS ExpiryDate,
         true AS IsCurrent
  FROM supplier_one WHERE rn = 1
)"""

DIM_PRODUCT_CTE = f"""
product_rows AS (
  SELECT *, upper({_strip('Code')}) AS ProductID FROM materials
),
product_one AS (
  SELECT *, row_number() OVER (PARTITION BY ProductID
      ORDER BY LastModifiedOnDate DESC NULLS LAST, Nom DESC NULLS LAST, TypeCode DESC NULLS LAST,
               IsServices DESC NULLS LAST, Stockable DESC NULLS LAST, EtatVente DESC NULLS LAST,
               EtatAchat DESC NULLS LAST, IsFret DESC NULLS LAST) AS rn
  FROM product_rows WHERE ProductID IS NOT NULL AND ProductID <> ''
),
dim_product AS (
  SELECT row_number() OVER (ORDER BY ProductID) AS ProductKey,
         ProductID,
         {_title("coalesce(trim(Nom, ' '), '')")} AS ProductName,
         coalesce(TypeCode, 'Unknown') AS ProductCategory,
         CASE WHEN IsServices = 1 THEN 'Service' ELSE 'Goods' END AS ProductType,
         coalesce(Stockable <> 0, false) AS IsStockable,
         coalesce(EtatVente <> 0, false) AS IsActiveForSale,
         coalesce(EtatAchat <> 0, false) AS IsActiveForPurchase,
         coalesce(IsFret <> 0, false) AS IsActive,
         LastModifiedOnDate AS EffectiveDate,
         {OPEN_EXPIRY} AS ExpiryDate,
         true AS IsCurrent
  FROM product_one WHERE rn = 1
)"""

DIM_EQUIPMENT_CTE = f"""
dim_equipment AS (
  SELECT row_number() OVER (ORDER BY CAST(e.ID AS VARCHAR)) AS EquipmentKey,
         CAST(e.ID AS VARCHAR) AS EquipmentID,
         coalesce({_title(_strip('e.Designation'))}, 'Unknown') AS EquipmentType,
         coalesce({_title(_strip('o.Designation'))}, 'Unknown') AS OperationType,
         coalesce(e.IsActive <> 0, false) AS IsActive,
         coalesce(e.LastModifiedOnDate, {EPOCH_1900}) AS EffectiveDate,
         {OPEN_EXPIRY} AS ExpiryDate,
         true AS IsCurrent
  FROM equipment e LEFT JOIN operation_types o ON e.ID_typeOp = o.ID
)"""

DIM_LOCATION_CTE = f"""
location_rows AS (
  SELECT DISTINCT ID, Libelle, CreatedOnDate, Kind FROM places
),
location_ranked AS (
  SELECT *,
         CASE Kind WHEN 'port' THEN 'Port' WHEN 'airport' THEN 'Airport' WHEN 'city' THEN 'City' END AS LocationType,
         row_number() OVER (PARTITION BY ID ORDER BY
             CASE Kind WHEN 'port' THEN 1 WHEN 'airport' THEN 2 WHEN 'city' THEN 3 ELSE 0 END DESC,
             CreatedOnDate DESC NULLS LAST, Libelle DESC NULLS LAST) AS rn
  FROM location_rows
),
dim_location AS (
  SELECT row_number() OVER (ORDER BY CAST(ID AS VARCHAR)) AS LocationKey,
         CAST(ID AS VARCHAR) AS LocationID,
         coalesce({_title('Libelle')}, 'Unknown') AS LocationName,
         coalesce(LocationType, 'Unknown') AS LocationType,
         true AS IsActive,
         coalesce(CreatedOnDate, {EPOCH_1900}) AS EffectiveDate,
         {OPEN_EXPIRY} AS ExpiryDate,
         true AS IsCurrent
  FROM location_ranked WHERE rn = 1
)"""

DIM_FREIGHT_TYPE_CTE = f"""
dim_freight_type AS (
  SELECT row_number() OVER (ORDER BY CAST(ID AS VARCHAR)) AS FreightTypeKey,
         CAST(ID AS VARCHAR) AS FreightTypeID,
         coalesce({_title('Designation')}, 'Unknown') AS FreightTypeName,
         true AS IsActive
  FROM freight_types
)"""

_DAYS = f"TRY_CAST({_strip('NumOfDays')} AS DOUBLE)"
DIM_PAYMENT_TERM_CTE = f"""
dim_payment_term AS (
  SELECT row_number() OVER (ORDER BY CAST(ID AS VARCHAR)) AS PaymentTermKey,
         CAST(ID AS VARCHAR) AS PaymentTermID,
         {_strip('Designation')} AS PaymentTermName,
         true AS IsActive,
         coalesce(CASE WHEN isfinite({_DAYS}) THEN CAST(trunc({_DAYS}) AS INTEGER) END, 0) AS PaymentDays
  FROM payment_terms WHERE ID IS NOT NULL
)"""

FACT_SHIPMENTS_CTE = f"""
ship_staged AS (
  SELECT s.*, d.DateDepart, d.DateArrivee, d.DateDepartReel, d.DateArriveeReel, d.ValMarchandise,
         d.ID_LieuChargement, d.ID_LieuLivraison, d.ID_Freight,
         coalesce(d.DateDepart, {AS_OF}) AS ShipmentDate
  FROM shipments s LEFT JOIN dossiers d ON s.ID_Dossier = d.ID
),
ship_customer_names AS (
  SELECT lower({_strip('CustomerName')}) AS nk, min(CustomerKey) AS CustomerKey
  FROM dim_customer GROUP BY 1 HAVING lower({_strip('CustomerName')}) <> ''
),
ship_classified AS (
  SELECT st.*, {_date_key('st.ShipmentDate')} AS DateKey, c.CustomerKey, e.EquipmentKey, f.FreightTypeKey,
         o.LocationKey AS OriginLocationKey, dl.LocationKey AS DestinationLocationKey,
         CASE WHEN st.ID IS NULL THEN 'null_id'
              WHEN year(st.ShipmentDate) NOT BETWEEN 2000 AND 2099 THEN 'bad_date'
              WHEN c.CustomerKey IS NULL THEN 'unmatched_customer'
              WHEN e.EquipmentKey IS NULL THEN 'unmatched_equipment'
              WHEN f.FreightTypeKey IS NULL THEN 'unmatched_freight_type'
              WHEN o.LocationKey IS NULL OR dl.LocationKey IS NULL THEN 'unmatched_location' END AS reason
  FROM ship_staged st
  LEFT JOIN ship_customer_names c ON lower({_strip("coalesce(st.Client, '')")}) = c.nk
  LEFT JOIN dim_equipment e ON CAST(st.ID_Equipement AS VARCHAR) = e.EquipmentID
  LEFT JOIN dim_freight_type f ON CAST(st.ID_Freight AS VARCHAR) = f.FreightTypeID
  LEFT JOIN dim_location o ON CAST(st.ID_LieuChargement AS VARCHAR) = o.LocationID
  LEFT JOIN dim_location dl ON CAST(st.ID_LieuLivraison AS VARCHAR) = dl.LocationID
),
ship_kept AS (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY Poids ASC NULLS LAST, Volume ASC NULLS LAST,
             nbColis ASC NULLS LAST, Client ASC NULLS LAST, ID_Equipement ASC NULLS LAST,
             ID_Dossier ASC NULLS LAST) AS rn
  FROM ship_classified WHERE reason IS NULL
),
fact_shipments AS (
  SELECT ID AS ShipmentID, DateKey, CustomerKey, EquipmentKey, FreightTypeKey, OriginLocationKey,
         DestinationLocationKey, ShipmentDate, DateArrivee AS PlannedArrivalDate,
         DateDepartReel AS ActualDepartureDate, DateArriveeReel AS ActualArrivalDate,
         CASE WHEN Poids IS NULL OR isnan(Poids) THEN 0.0 ELSE Poids END AS TotalWeight,
         CASE WHEN Volume IS NULL OR isnan(Volume) THEN 0.0 ELSE Volume END AS TotalVolume,
         CAST(coalesce(nbColis, 0) AS INTEGER) AS TotalPackages,
         CASE WHEN ValMarchandise IS NULL OR isnan(ValMarchandise) THEN 0.0 ELSE ValMarchandise END AS ShipmentValue,
         CAST(coalesce(datediff('day', CAST(DateDepart AS DATE), CAST(DateArriveeReel AS DATE)), 0) AS INTEGER) AS DurationDays,
         DateArriveeReel IS NOT NULL AS IsDelivered
  FROM ship_kept WHERE rn = 1
)"""

FACT_INVOICES_CTE = f"""
inv_staged AS (
  SELECT ID AS InvoiceID, InvoiceDate AS SourceDate, Supplier AS PartyName, TotalTTCAmount AS TotalAmount,
         TotalTaxAmount AS TaxAmount, TotalNetAmount AS NetAmount, Statut AS StatusText,
         DueDate AS SourceDueDate, ID_PaymentTerms AS SourceTermID, 'Purchase' AS InvoiceType,
         coalesce(IsDeleted, 0) <> 0 AS deleted
  FROM purchase_invoices
  UNION ALL
  SELECT ID, DateFacture, RaisonSociale, TotalTTC, TotalTVA, TotalTTC, CAST(ID_STATUS AS VARCHAR),
         EcheanceDate, ID_NATURE, 'Sales', false
  FROM sales_invoices
),
inv_party_keys AS (
  SELECT 'Sales' AS t, k, min(CustomerKey) AS pk
  FROM (SELECT {_match_key('CustomerName')} AS k, CustomerKey FROM dim_customer) GROUP BY k
  UNION ALL
  SELECT 'Purchase', k, min(SupplierKey)
  FROM (SELECT {_match_key('SupplierName')} AS k, SupplierKey FROM dim_supplier) GROUP BY k
),
inv_classified AS (
  SELECT i.*, CAST(CAST(i.SourceDate AS DATE) AS TIMESTAMP) AS InvoiceDate, pk.pk AS PartyKey,
         pt.PaymentTermKey, pt.PaymentDays,
         CASE WHEN i.deleted THEN 'deleted'
              WHEN i.InvoiceType = 'Sales' AND i.InvoiceID IS NULL THEN 'null_id'
              WHEN i.SourceDate IS NULL OR year(i.SourceDate) NOT BETWEEN 2000 AND 2099 THEN 'bad_date'
              WHEN i.InvoiceType = 'Sales' AND pk.pk IS NULL THEN 'unmatched_customer'
              WHEN i.InvoiceType = 'Purchase' AND pk.pk IS NULL THEN 'unmatched_supplier' END AS reason
  FROM inv_staged i
  LEFT JOIN inv_party_keys pk ON pk.t = i.InvoiceType AND pk.k = {_match_key('i.PartyName')} AND pk.k <> ''
  LEFT JOIN dim_payment_term pt ON CAST(i.SourceTermID AS VARCHAR) = pt.PaymentTermID
),
inv_rows AS (
  SELECT InvoiceID, InvoiceDate, {_date_key('InvoiceDate')} AS DateKey,
         CASE WHEN InvoiceType = 'Sales' THEN PartyKey ELSE 0 END AS CustomerKey,
         CASE WHEN InvoiceType = 'Sales' THEN 0 ELSE PartyKey END AS SupplierKey,
         TotalAmount, TaxAmount,
         CASE WHEN TaxAmount = 0 AND NetAmount = 0 AND (TotalAmount IS NULL OR TotalAmount <> 0)
              THEN TotalAmount ELSE NetAmount END AS NetAmount,
         CAST(coalesce(CASE StatusText WHEN 'Validée' THEN 1 WHEN 'Payée' THEN 2 WHEN 'En attente' THEN 3
                                       WHEN 'Annulée' THEN 4 END,
                       TRY_CAST(StatusText AS INTEGER), 0) AS INTEGER) AS PaymentStatus,
         coalesce(SourceDueDate, InvoiceDate + to_days(CAST(coalesce(PaymentDays, 30) AS INTEGER))) AS PaymentDueDate,
         coalesce(PaymentTermKey, 0) AS PaymentTermKey,
         InvoiceType
  FROM inv_classified WHERE reason IS NULL
),
fact_invoices AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY InvoiceID ORDER BY InvoiceDate DESC NULLS LAST,
               (InvoiceType = 'Purchase') DESC, TotalAmount DESC NULLS LAST, DateKey DESC,
               CustomerKey DESC NULLS LAST, SupplierKey DESC NULLS LAST, TaxAmount DESC NULLS LAST,
               NetAmount DESC NULLS LAST, PaymentStatus DESC, PaymentDueDate DESC NULLS LAST,
               PaymentTermKey DESC) AS rn
    FROM inv_rows) WHERE rn = 1
)"""

WAREHOUSE_CTES = ",".join(
    [
        DIM_CUSTOMER_CTE,
        DIM_SUPPLIER_CTE,
        DIM_PRODUCT_CTE,
        DIM_EQUIPMENT_CTE,
        DIM_LOCATION_CTE,
        DIM_FREIGHT_TYPE_CTE,
        DIM_PAYMENT_TERM_CTE,
        FACT_SHIPMENTS_CTE,
        FACT_INVOICES_CTE,
    ]
)


def _with(select: str) -> str:
    return f"WITH {WAREHOUSE_CTES},\nresult AS ({select})\nSELECT * FROM result"


CUSTOMER_PROFITABILITY_SELECT = f"""
  SELECT f.CustomerKey, c.CustomerID,
         {_money_sum('f.TotalAmount')} AS TotalAmount,
         {_money_sum('f.NetAmount')} AS NetAmount,
         0.6 * {_money_sum('f.NetAmount')} AS EstimatedCost,
         count(DISTINCT f.InvoiceID) AS InvoiceCount,
         {_money_sum('f.NetAmount')} - 0.6 * {_money_sum('f.NetAmount')} AS Profit,
         CASE WHEN {_money_sum('f.NetAmount')} = 0 THEN 0.0
              ELSE ({_money_sum('f.NetAmount')} - 0.6 * {_money_sum('f.NetAmount')}) / {_money_sum('f.NetAmount')} END AS MarginPct
  FROM fact_invoices f LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
  WHERE f.InvoiceType = 'Sales' AND f.CustomerKey IS NOT NULL
  GROUP BY f.CustomerKey, c.CustomerID"""

_PERFORMANCE_SELECT = """
  SELECT ShipmentID AS ShipmentKey, PlannedArrivalDate AS PlannedDeliveryDate, ActualArrivalDate AS ActualDeliveryDate,
         CAST(datediff('day', CAST(PlannedArrivalDate AS DATE), CAST(ActualArrivalDate AS DATE)) AS INTEGER) AS DeliveryVariance,
         CASE WHEN datediff('day', CAST(PlannedArrivalDate AS DATE), CAST(ActualArrivalDate AS DATE)) <= 0 THEN 1 ELSE 0 END AS OnTimeDeliveryFlag,
         CAST(NULL AS DOUBLE) AS CustomerSatisfactionScore
  FROM fact_shipments"""

_RFM_SELECT = f"""
  SELECT f.CustomerKey, c.CustomerID,
         CAST(coalesce(floor(date_diff('microsecond', max(f.InvoiceDate), {AS_OF}) / 86400000000.0), 9999) AS BIGINT) AS Recency,
         count(DISTINCT f.InvoiceID) AS Frequency,
         {_money_sum('f.NetAmount')} AS Monetary
  FROM fact_invoices f LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
  WHERE f.InvoiceType = 'Sales'
  GROUP BY f.CustomerKey, c.CustomerID"""


def _quartile(rank: str, n: str) -> str:
    return f"CASE WHEN {n} <= 1 THEN 1 ELSE least(4, greatest(1, CAST(floor((4 * ({rank} - 1) + {n} - 2) / ({n} - 1)) AS INTEGER))) END"


_LANES = """
  SELECT fs.*, o.LocationID AS OriginLocationID, d.LocationID AS DestinationLocationID
  FROM fact_shipments fs
  LEFT JOIN dim_location o ON fs.OriginLocationKey = o.LocationKey
  LEFT JOIN dim_location d ON fs.DestinationLocationKey = d.LocationKey"""

ORACLE_SQL: dict[str, str] = {
    "dim_customer_load": f"WITH {DIM_CUSTOMER_CTE} SELECT * FROM dim_customer",
    "dim_supplier_load": f"WITH {DIM_SUPPLIER_CTE} SELECT * FROM dim_supplier",
    "dim_product_load": f"WITH {DIM_PRODUCT_CTE} SELECT * FROM dim_product",
    "dim_equipment_load": f"WITH {DIM_EQUIPMENT_CTE} SELECT * FROM dim_equipment",
    "dim_location_load": f"WITH {DIM_LOCATION_CTE} SELECT * FROM dim_location",
    "dim_freight_type_load": f"WITH {DIM_FREIGHT_TYPE_CTE} SELECT * FROM dim_freight_type",
    "dim_payment_term_load": f"WITH {DIM_PAYMENT_TERM_CTE} SELECT * FROM dim_payment_term",
    "fact_shipments_load": _with("SELECT * FROM fact_shipments"),
    "fact_invoices_load": _with("SELECT * FROM fact_invoices"),
    "customer_profitability": _with(CUSTOMER_PROFITABILITY_SELECT),
    "top_customers": _with(
        f"""SELECT CAST(row_number() OVER (ORDER BY NetAmount DESC, CustomerID ASC) AS INTEGER) AS rank,
                   CustomerKey, CustomerID, NetAmount, TotalAmount, Profit, MarginPct, InvoiceCount
            FROM ({CUSTOMER_PROFITABILITY_SELECT}) p
            ORDER BY NetAmount DESC, CustomerID ASC LIMIT 10"""
    ),
    "customer_profitability_with_shipments": _with(
        f"""SELECT p.*, coalesce(s.v, 0.0) AS ShipmentValueSum
            FROM ({CUSTOMER_PROFITABILITY_SELECT}) p
            LEFT JOIN (SELECT CustomerKey, {_money_sum('ShipmentValue')} AS v FROM fact_shipments GROUP BY 1) s
              ON p.CustomerKey = s.CustomerKey"""
    ),
    "rfm_metrics": _with(_RFM_SELECT),
    "rfm_scores": _with(
        f"""SELECT CustomerKey, CustomerID, Recency, Frequency, Monetary,
                   CAST(5 - {_quartile('rr', 'n')} AS INTEGER) AS R_rank,
                   CAST({_quartile('fr', 'n')} AS INTEGER) AS F_rank,
                   CAST({_quartile('mr', 'n')} AS INTEGER) AS M_rank,
                   CAST(100 * (5 - {_quartile('rr', 'n')}) + 10 * {_quartile('fr', 'n')} + {_quartile('mr', 'n')} AS INTEGER) AS RFM_Score
            FROM (SELECT *, count(*) OVER () AS n,
                         row_number() OVER (ORDER BY Recency, CustomerID) AS rr,
                         row_number() OVER (ORDER BY Frequency, CustomerID) AS fr,
                         row_number() OVER (ORDER BY Monetary, CustomerID) AS mr
                  FROM ({_RFM_SELECT}) m) r"""
    ),
    "shipment_performance": _with(_PERFORMANCE_SELECT),
    "ontime_share": _with(
        f"""SELECT OnTimeDeliveryFlag, count(*) AS shipment_count,
                   100.0 * count(*) / sum(count(*)) OVER () AS share_pct
            FROM ({_PERFORMANCE_SELECT}) p WHERE OnTimeDeliveryFlag IS NOT NULL GROUP BY 1"""
    ),
    "payment_status_counts": _with(
        "SELECT PaymentStatus, count(*) AS invoice_count FROM fact_invoices WHERE PaymentStatus IS NOT NULL GROUP BY 1"
    ),
    "daily_shipments": _with(
        "SELECT CAST(ShipmentDate AS DATE) AS date, count(*) AS shipment_count FROM fact_shipments "
        "WHERE ShipmentDate IS NOT NULL GROUP BY 1"
    ),
    "monthly_invoices": _with(
        """SELECT CAST(last_day(m) AS DATE) AS month_end, coalesce(c.n, 0) AS invoice_count
           FROM (SELECT unnest(generate_series(date_trunc('month', min(InvoiceDate)), date_trunc('month', max(InvoiceDate)),
                                               INTERVAL 1 MONTH)) AS m FROM fact_invoices HAVING count(*) > 0) s
           LEFT JOIN (SELECT last_day(InvoiceDate) AS me, count(*) AS n FROM fact_invoices GROUP BY 1) c
             ON last_day(s.m) = c.me"""
    ),
    "lane_performance": _with(
        f"""SELECT OriginLocationID, DestinationLocationID, count(*) AS shipment_count,
                   count(*) FILTER (WHERE IsDelivered) AS delivered_count,
                   count(*) FILTER (WHERE p.OnTimeDeliveryFlag = 1) AS on_time_count,
                   {_money_sum('TotalWeight')} AS total_weight,
                   avg(p.DeliveryVariance) AS avg_delivery_variance
            FROM ({_LANES}) l JOIN ({_PERFORMANCE_SELECT}) p ON l.ShipmentID = p.ShipmentKey
            GROUP BY 1, 2"""
    ),
    "freight_type_monthly": _with(
        f"""SELECT ft.FreightTypeID, CAST(date_trunc('month', ShipmentDate) AS DATE) AS month, count(*) AS shipment_count,
                   {_money_sum('TotalWeight')} AS total_weight, {_money_sum('TotalVolume')} AS total_volume,
                   {_money_sum('ShipmentValue')} AS total_value
            FROM fact_shipments fs LEFT JOIN dim_freight_type ft ON fs.FreightTypeKey = ft.FreightTypeKey
            GROUP BY 1, 2"""
    ),
    "equipment_utilization": _with(
        f"""SELECT e.EquipmentID, e.EquipmentType, count(*) AS shipment_count, {_money_sum('TotalWeight')} AS total_weight,
                   count(DISTINCT CAST(ShipmentDate AS DATE)) AS active_days,
                   min(CAST(ShipmentDate AS DATE)) AS first_date, max(CAST(ShipmentDate AS DATE)) AS last_date
            FROM fact_shipments fs LEFT JOIN dim_equipment e ON fs.EquipmentKey = e.EquipmentKey
            GROUP BY 1, 2"""
    ),
    "receivables_aging": _with(
        f"""SELECT c.CustomerID,
                   CASE WHEN d <= 0 THEN 'current' WHEN d <= 30 THEN '1-30' WHEN d <= 60 THEN '31-60'
                        WHEN d <= 90 THEN '61-90' ELSE '90+' END AS bucket,
                   count(*) AS invoice_count, {_money_sum('TotalAmount')} AS amount
            FROM (SELECT *, datediff('day', CAST(PaymentDueDate AS DATE), DATE '2026-07-01') AS d FROM fact_invoices
                  WHERE InvoiceType = 'Sales' AND NOT coalesce(PaymentStatus IN (2, 4), false)) f
            LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
            GROUP BY 1, 2"""
    ),
    "cash_due_weekly": _with(
        f"""SELECT CAST(date_trunc('week', CAST(PaymentDueDate AS DATE)) AS DATE) AS week_start, count(*) AS invoice_count,
                   {_money_sum('TotalAmount')} AS amount_due
            FROM fact_invoices
            WHERE InvoiceType = 'Sales' AND NOT coalesce(PaymentStatus IN (2, 4), false) AND PaymentDueDate IS NOT NULL
            GROUP BY 1"""
    ),
    "supplier_monthly_spend": _with(
        f"""SELECT s.SupplierID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, count(*) AS invoice_count,
                   {_money_sum('TotalAmount')} AS total_amount, {_money_sum('TaxAmount')} AS tax_amount,
                   {_money_sum('NetAmount')} AS net_amount
            FROM fact_invoices f LEFT JOIN dim_supplier s ON f.SupplierKey = s.SupplierKey
            WHERE InvoiceType = 'Purchase' GROUP BY 1, 2"""
    ),
    "customer_monthly_revenue": _with(
        f"""SELECT CustomerID, month, CAST(rev AS DOUBLE) AS revenue,
                   CAST(sum(rev) OVER (PARTITION BY CustomerID ORDER BY month ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS cumulative_revenue,
                   CAST(rank() OVER (PARTITION BY month ORDER BY rev DESC) AS INTEGER) AS month_rank
            FROM (SELECT c.CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month,
                         sum(coalesce(TRY_CAST(NetAmount AS DECIMAL(38,10)), 0)) AS rev
                  FROM fact_invoices f LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
                  WHERE InvoiceType = 'Sales' GROUP BY 1, 2) m"""
    ),
    "on_time_by_month": _with(
        f"""SELECT CAST(date_trunc('month', ActualDeliveryDate) AS DATE) AS month, count(*) AS delivered_count,
                   count(*) FILTER (WHERE OnTimeDeliveryFlag = 1) AS on_time_count,
                   100.0 * count(*) FILTER (WHERE OnTimeDeliveryFlag = 1) / count(*) AS on_time_pct,
                   avg(DeliveryVariance) AS avg_delivery_variance
            FROM ({_PERFORMANCE_SELECT}) p WHERE ActualDeliveryDate IS NOT NULL GROUP BY 1"""
    ),
    "lane_transit_quantiles": _with(
        f"""SELECT OriginLocationID, DestinationLocationID, max(n) AS delivered_count,
                   CAST(min(DurationDays) FILTER (WHERE cum >= 0.5 * n) AS INTEGER) AS median_days,
                   CAST(min(DurationDays) FILTER (WHERE cum >= 0.9 * n) AS INTEGER) AS p90_days
            FROM (SELECT OriginLocationID, DestinationLocationID, DurationDays,
                         sum(c) OVER (PARTITION BY OriginLocationID, DestinationLocationID ORDER BY DurationDays
                                      ROWS UNBOUNDED PRECEDING) AS cum,
                         sum(c) OVER (PARTITION BY OriginLocationID, DestinationLocationID) AS n
                  FROM (SELECT OriginLocationID, DestinationLocationID, DurationDays, count(*) AS c
                        FROM ({_LANES}) l WHERE IsDelivered GROUP BY 1, 2, 3) g) q
            GROUP BY 1, 2"""
    ),
    "reject_counts": _with(
        """SELECT fact, reason, coalesce(n, 0) AS rows FROM (
             SELECT 'FactShipments' AS fact, unnest(['null_id', 'bad_date', 'unmatched_customer', 'unmatched_equipment',
                    'unmatched_freight_type', 'unmatched_location', 'duplicate_id']) AS reason
             UNION ALL
             SELECT 'FactInvoices', unnest(['deleted', 'null_id', 'bad_date', 'unmatched_customer', 'unmatched_supplier',
                    'duplicate_id'])) r
           LEFT JOIN (
             SELECT 'FactShipments' AS f, reason AS rsn, count(*) AS n FROM ship_classified WHERE reason IS NOT NULL GROUP BY 2
             UNION ALL
             SELECT 'FactShipments', 'duplicate_id', count(*) - count(DISTINCT ID) FROM ship_classified WHERE reason IS NULL
             UNION ALL
             SELECT 'FactInvoices', reason, count(*) FROM inv_classified WHERE reason IS NOT NULL GROUP BY 2
             UNION ALL
             SELECT 'FactInvoices', 'duplicate_id', count(*) - count(DISTINCT InvoiceID) FROM inv_classified WHERE reason IS NULL
           ) c ON r.fact = c.f AND r.reason = c.rsn"""
    ),
    "party_match_keys": f"""
        SELECT name, {_match_key('name')} AS match_key FROM (
          SELECT RaisonSociale AS name FROM parties UNION SELECT Client FROM shipments
          UNION SELECT RaisonSociale FROM sales_invoices UNION SELECT Supplier FROM purchase_invoices)
        WHERE name IS NOT NULL""",
    "namesake_parties": f"""
        SELECT match_key, count(DISTINCT ID) AS party_count, list_sort(list(DISTINCT ID)) AS ids,
               list_sort(list(DISTINCT RaisonSociale)) AS names
        FROM (SELECT ID, RaisonSociale, {_match_key('RaisonSociale')} AS match_key FROM parties
              WHERE RaisonSociale IS NOT NULL)
        WHERE match_key <> '' GROUP BY 1 HAVING count(DISTINCT ID) >= 2""",
}


def all_sql() -> dict[str, str]:
    return dict(ORACLE_SQL)
