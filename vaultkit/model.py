"""The shop's data model, declared once.

Source tables (as the services define them), the extracts' text layout, and the
Data Vault built from them (7 hubs, 6 links, 8 satellites). Spark schemas,
parsing rules, change decoding and every vault load are derived from these
declarations; adding a table or a satellite is a change here only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Declared column kinds and their Spark types.
SERIAL, UUID, TEXT, DATE, TS, DEC, COORD, INT, BOOL = (
    "serial", "uuid", "text", "date", "ts", "dec", "coord", "int", "bool")

SPARK_TYPES = {
    SERIAL: T.LongType(),
    UUID: T.StringType(),
    TEXT: T.StringType(),
    DATE: T.DateType(),
    TS: T.TimestampNTZType(),
    DEC: T.DecimalType(18, 2),
    COORD: T.DecimalType(11, 8),
    INT: T.IntegerType(),
    BOOL: T.BooleanType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    kind: str = TEXT
    width: int | None = None      # maximum length in characters, text only
    required: bool = False        # NOT NULL in the source

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class SourceTable:
    service: str
    name: str
    columns: tuple[Column, ...]
    business_key: str | None       # unique natural key, None for order items and histories
    change_key: str | None         # key text reported for change events
    has_extract: bool = True

    @property
    def serial(self) -> str:
        return self.columns[0].name

    @property
    def topic(self) -> str:
        return f"{self.service}.public.{self.name}"

    @property
    def extract_name(self) -> str:
        return f"{self.service}_{self.name}"

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type) for c in self.columns])

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


def _c(name, kind=TEXT, width=None, required=False):
    return Column(name, kind, width, required)


VALIDITY = (_c("effective_from", TS), _c("effective_to", TS), _c("is_current", BOOL))
AUDIT = (_c("created_at", TS), _c("updated_at", TS), _c("created_by"), _c("updated_by"))

USERS = SourceTable("user_service", "users", (
    _c("user_id", SERIAL, required=True), _c("user_external_id", UUID, required=True),
    _c("email", TEXT, 255, True), _c("first_name", TEXT, 255), _c("last_name", TEXT, 255),
    _c("phone", TEXT, 50), _c("date_of_birth", DATE), _c("registration_date", DATE),
    _c("status", TEXT, 50), *VALIDITY, *AUDIT), "user_external_id", "user_external_id")

USER_ADDRESSES = SourceTable("user_service", "user_addresses", (
    _c("address_id", SERIAL, required=True), _c("address_external_id", UUID, required=True),
    _c("user_external_id", UUID, required=True), _c("address_type", TEXT, 50),
    _c("country", TEXT, 100), _c("region", TEXT, 100), _c("city", TEXT, 100),
    _c("street_address", TEXT, 255), _c("postal_code", TEXT, 20), _c("apartment", TEXT, 50),
    _c("is_default", BOOL), *VALIDITY, *AUDIT), "address_external_id", "address_external_id")

PRODUCTS = SourceTable("order_service", "products", (
    _c("product_id", SERIAL, required=True), _c("product_sku", TEXT, 100, True),
    _c("product_name", TEXT, 255), _c("category", TEXT, 100), _c("brand", TEXT, 100),
    _c("price", DEC), _c("currency", TEXT, 10), _c("weight_grams", INT),
    _c("dimensions_length_cm", DEC), _c("dimensions_width_cm", DEC),
    _c("dimensions_height_cm", DEC), _c("is_active", BOOL), *VALIDITY, *AUDIT),
    "product_sku", "product_sku")

ORDERS = SourceTable("order_service", "orders", (
    _c("order_id", SERIAL, required=True), _c("order_external_id", UUID, required=True),
    _c("user_external_id", UUID, required=True), _c("order_number", TEXT, 100),
    _c("order_date", DATE), _c("status", TEXT, 50), _c("subtotal", DEC), _c("tax_amount", DEC),
    _c("shipping_cost", DEC), _c("discount_amount", DEC), _c("currency", TEXT, 10),
    _c("delivery_address_external_id", UUID), _c("delivery_type", TEXT, 50),
    _c("expected_delivery_date", DATE), _c("actual_delivery_date", DATE),
    _c("payment_method", TEXT, 50), _c("payment_status", TEXT, 50), *VALIDITY, *AUDIT),
    "order_external_id", "order_external_id")

ORDER_ITEMS = SourceTable("order_service", "order_items", (
    _c("order_item_id", SERIAL, required=True), _c("order_external_id", UUID, required=True),
    _c("product_sku", TEXT, 100, True), _c("quantity", INT), _c("unit_price", DEC),
    _c("total_price", DEC), _c("product_name_snapshot", TEXT, 255),
    _c("product_category_snapshot", TEXT, 100), _c("product_brand_snapshot", TEXT, 100),
    *AUDIT), None, "order_external_id")

WAREHOUSES = SourceTable("logistics_service", "warehouses", (
    _c("warehouse_id", SERIAL, required=True), _c("warehouse_code", TEXT, 100, True),
    _c("warehouse_name", TEXT, 255), _c("warehouse_type", TEXT, 50), _c("country", TEXT, 100),
    _c("region", TEXT, 100), _c("city", TEXT, 100), _c("street_address", TEXT, 255),
    _c("postal_code", TEXT, 20), _c("is_active", BOOL), _c("max_capacity_cubic_meters", DEC),
    _c("operating_hours", TEXT, 255), _c("contact_phone", TEXT, 50),
    _c("manager_name", TEXT, 255), *VALIDITY, *AUDIT), "warehouse_code", "warehouse_code")

PICKUP_POINTS = SourceTable("logistics_service", "pickup_points", (
    _c("pickup_point_id", SERIAL, required=True), _c("pickup_point_code", TEXT, 100, True),
    _c("pickup_point_name", TEXT, 255), _c("pickup_point_type", TEXT, 50),
    _c("country", TEXT, 100), _c("region", TEXT, 100), _c("city", TEXT, 100),
    _c("street_address", TEXT, 255), _c("postal_code", TEXT, 20), _c("is_active", BOOL),
    _c("max_capacity_packages", INT), _c("operating_hours", TEXT, 255),
    _c("contact_phone", TEXT, 50), _c("partner_name", TEXT, 255), *VALIDITY, *AUDIT),
    "pickup_point_code", "pickup_point_code")

SHIPMENTS = SourceTable("logistics_service", "shipments", (
    _c("shipment_id", SERIAL, required=True), _c("shipment_external_id", UUID, required=True),
    _c("order_external_id", UUID, required=True), _c("tracking_number", TEXT, 100),
    _c("status", TEXT, 50), _c("weight_grams", INT), _c("volume_cubic_cm", DEC),
    _c("package_count", INT), _c("origin_warehouse_code", TEXT, 100),
    _c("destination_type", TEXT, 50), _c("destination_pickup_point_code", TEXT, 100),
    _c("destination_address_external_id", UUID), _c("created_date", DATE),
    _c("dispatched_date", DATE), _c("estimated_delivery_date", DATE),
    _c("actual_delivery_date", DATE), _c("delivery_notes"), _c("recipient_name", TEXT, 255),
    _c("delivery_signature"), *VALIDITY, *AUDIT), "shipment_external_id", "shipment_external_id")

# Insert-only history tables: captured by the change log, never extracted.
USER_STATUS_HISTORY = SourceTable("user_service", "user_status_history", (
    _c("history_id", SERIAL, required=True), _c("user_external_id", required=True),
    _c("old_status"), _c("new_status"), _c("change_reason"), _c("changed_at", TS),
    _c("changed_by"), _c("session_id"), _c("ip_address"), _c("user_agent")),
    None, None, has_extract=False)

ORDER_STATUS_HISTORY = SourceTable("order_service", "order_status_history", (
    _c("history_id", SERIAL, required=True), _c("order_external_id", required=True),
    _c("old_status"), _c("new_status"), _c("change_reason"), _c("changed_at", TS),
    _c("changed_by"), _c("session_id"), _c("ip_address"), _c("notes")),
    None, None, has_extract=False)

SHIPMENT_STATUS_HISTORY = SourceTable("logistics_service", "shipment_status_history", (
    _c("history_id", SERIAL, required=True), _c("shipment_external_id", required=True),
    _c("old_status"), _c("new_status"), _c("change_reason"), _c("changed_at", TS),
    _c("changed_by"), _c("location_type"), _c("location_code"), _c("notes"),
    _c("customer_notified", BOOL)), None, None, has_extract=False)

SHIPMENT_MOVEMENTS = SourceTable("logistics_service", "shipment_movements", (
    _c("movement_id", SERIAL, required=True), _c("shipment_external_id", required=True),
    _c("movement_type"), _c("location_type"), _c("location_code"), _c("movement_datetime", TS),
    _c("operator_name"), _c("notes"), _c("latitude", COORD), _c("longitude", COORD),
    _c("created_at", TS), _c("created_by")), None, None, has_extract=False)

# Extracted tables in load order: parents before children.
EXTRACT_TABLES = (USERS, USER_ADDRESSES, PRODUCTS, ORDERS, ORDER_ITEMS, WAREHOUSES,
                  PICKUP_POINTS, SHIPMENTS)
HISTORY_TABLES = (USER_STATUS_HISTORY, ORDER_STATUS_HISTORY, SHIPMENT_STATUS_HISTORY,
                  SHIPMENT_MOVEMENTS)
SOURCE_TABLES = EXTRACT_TABLES + HISTORY_TABLES
TABLES_BY_NAME = {t.name: t for t in SOURCE_TABLES}
SOURCE_TOPICS = tuple(t.topic for t in SOURCE_TABLES)

# The moment the extracts were taken; snapshot events carry it as source time.
EXTRACT_TIME = "2024-10-01 00:00:00"


@dataclass(frozen=True)
class ForeignKey:
    name: str
    child: str
    child_column: str
    parent: str
    on_delete: str   # cascade, restrict

# The source databases' foreign keys (name, child table and column, parent table, delete rule).
FOREIGN_KEYS = (
    ForeignKey("fk_user_addresses_user", "user_addresses", "user_external_id", "users", "cascade"),
    ForeignKey("fk_user_status_history_user", "user_status_history", "user_external_id", "users", "cascade"),
    ForeignKey("fk_order_items_order", "order_items", "order_external_id", "orders", "cascade"),
    ForeignKey("fk_order_status_history_order", "order_status_history", "order_external_id", "orders", "cascade"),
    ForeignKey("fk_order_items_product", "order_items", "product_sku", "products", "restrict"),
    ForeignKey("fk_shipments_warehouse", "shipments", "origin_warehouse_code", "warehouses", "restrict"),
    ForeignKey("fk_shipments_pickup_point", "shipments", "destination_pickup_point_code", "pickup_points", "restrict"),
    ForeignKey("fk_shipment_movements_shipment", "shipment_movements", "shipment_external_id", "shipments", "cascade"),
    ForeignKey("fk_shipment_status_history_shipment", "shipment_status_history", "shipment_external_id", "shipments", "cascade"),
)


# ---------------------------------------------------------------- vault model

@dataclass(frozen=True)
class HubSpec:
    name: str
    source: str          # source table name
    key: str             # business key column, kept under the same name

    @property
    def key_columns(self) -> tuple[str, ...]:
        return (self.key,)

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"


@dataclass(frozen=True)
class LinkSpec:
    name: str
    source: str
    keys: tuple[tuple[str, str], ...]   # (vault column, source column) per hub

    @property
    def key_columns(self) -> tuple[str, ...]:
        return tuple(column for column, _ in self.keys)

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"


@dataclass(frozen=True)
class SatelliteSpec:
    name: str
    source: str
    parent_column: str          # the <parent>_bk column
    parent_source: str          # source column that fills it
    attributes: tuple[str, ...]
    version_key: str | None = None   # versions are kept per this column when set (item satellite)

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def key_columns(self) -> tuple[str, ...]:
        return (self.version_key,) if self.version_key else (self.parent_column,)


HUBS = (
    HubSpec("hub_user", "users", "user_external_id"),
    HubSpec("hub_address", "user_addresses", "address_external_id"),
    HubSpec("hub_order", "orders", "order_external_id"),
    HubSpec("hub_product", "products", "product_sku"),
    HubSpec("hub_warehouse", "warehouses", "warehouse_code"),
    HubSpec("hub_pickup_point", "pickup_points", "pickup_point_code"),
    HubSpec("hub_shipment", "shipments", "shipment_external_id"),
)

LINKS = (
    LinkSpec("lnk_user_address", "user_addresses",
             (("hub_user_bk", "user_external_id"), ("hub_address_bk", "address_external_id"))),
    LinkSpec("lnk_order_user", "orders",
             (("hub_order_bk", "order_external_id"), ("hub_user_bk", "user_external_id"))),
    LinkSpec("lnk_order_product", "order_items",
             (("hub_order_bk", "order_external_id"), ("hub_product_bk", "product_sku"))),
    LinkSpec("lnk_shipment_order", "shipments",
             (("hub_shipment_bk", "shipment_external_id"), ("hub_order_bk", "order_external_id"))),
    LinkSpec("lnk_shipment_warehouse", "shipments",
             (("hub_shipment_bk", "shipment_external_id"), ("hub_warehouse_bk", "origin_warehouse_code"))),
    LinkSpec("lnk_shipment_pickup_point", "shipments",
             (("hub_shipment_bk", "shipment_external_id"),
              ("hub_pickup_point_bk", "destination_pickup_point_code"))),
)

SATELLITES = (
    SatelliteSpec("sat_user_details", "users", "hub_user_bk", "user_external_id",
                  ("email", "first_name", "last_name", "phone", "date_of_birth",
                   "registration_date", "status")),
    SatelliteSpec("sat_user_address", "user_addresses", "hub_address_bk", "address_external_id",
                  ("user_external_id", "address_type", "country", "region", "city",
                   "street_address", "postal_code", "apartment", "is_default")),
    SatelliteSpec("sat_order_details", "orders", "hub_order_bk", "order_external_id",
                  ("user_external_id", "order_number", "order_date", "status", "subtotal",
                   "tax_amount", "shipping_cost", "discount_amount", "currency", "delivery_type",
                   "expected_delivery_date", "actual_delivery_date", "payment_method",
                   "payment_status")),
    SatelliteSpec("sat_product_details", "products", "hub_product_bk", "product_sku",
                  ("product_name", "category", "brand", "price", "currency", "weight_grams",
                   "dimensions_length_cm", "dimensions_width_cm", "dimensions_height_cm",
                   "is_active")),
    SatelliteSpec("sat_order_item_details", "order_items", "lnk_order_product_bk",
                  "order_external_id",
                  ("product_sku", "quantity", "unit_price", "total_price", "product_name_snapshot",
                   "product_category_snapshot", "product_brand_snapshot"),
                  version_key="order_item_id"),
    SatelliteSpec("sat_warehouse_details", "warehouses", "hub_warehouse_bk", "warehouse_code",
                  ("warehouse_name", "warehouse_type", "country", "region", "city",
                   "street_address", "postal_code", "is_active", "max_capacity_cubic_meters",
                   "operating_hours", "contact_phone", "manager_name")),
    SatelliteSpec("sat_pickup_point_details", "pickup_points", "hub_pickup_point_bk",
                  "pickup_point_code",
                  ("pickup_point_name", "pickup_point_type", "country", "region", "city",
                   "street_address", "postal_code", "is_active", "max_capacity_packages",
                   "operating_hours", "contact_phone", "partner_name")),
    SatelliteSpec("sat_shipment_details", "shipments", "hub_shipment_bk", "shipment_external_id",
                  ("order_external_id", "tracking_number", "status", "weight_grams",
                   "volume_cubic_cm", "package_count", "destination_type", "created_date",
                   "dispatched_date", "estimated_delivery_date", "actual_delivery_date",
                   "delivery_notes", "recipient_name")),
)

VAULT_TABLES = tuple(s.name for s in HUBS) + tuple(s.name for s in LINKS) + tuple(
    s.name for s in SATELLITES)
SPECS_BY_NAME = {s.name: s for s in (*HUBS, *LINKS, *SATELLITES)}


def record_source(table_name: str) -> str:
    """The service a vault row comes from."""
    return TABLES_BY_NAME[table_name].service
