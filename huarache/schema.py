"""Declared schemas of the raw tables and the constants of the store's model.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADDRESS = T.StructType(
    [
        T.StructField("street", T.StringType()),
        T.StructField("ext_no", T.StringType()),
        T.StructField("int_no", T.StringType()),
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("mun_code", T.StringType()),
    ]
)

MONEY = T.DecimalType(12, 2)
SIZE = T.DecimalType(3, 1)

VARIANT = T.StructType(
    [
        T.StructField("sku_id", T.LongType()),
        T.StructField("size_id", T.IntegerType()),
        T.StructField("size", SIZE),
        T.StructField("colour_id", T.IntegerType()),
        T.StructField("colour", T.StringType()),
    ]
)

ORDER_ITEM = T.StructType(
    [
        T.StructField("stock_id", T.LongType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("unit_cost", MONEY),
    ]
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "municipalities": _struct(
        ("mun_code", T.StringType()),
        ("mun_name", T.StringType()),
        ("state_code", T.StringType()),
        ("state_name", T.StringType()),
    ),
    "branches": _struct(
        ("branch_id", T.LongType()),
        ("name", T.StringType()),
        ("phone", T.StringType()),
        ("address", ADDRESS),
    ),
    "sellers": _struct(
        ("seller_id", T.LongType()),
        ("first_name", T.StringType()),
        ("surname1", T.StringType()),
        ("surname2", T.StringType()),
        ("birth_date", T.DateType()),
        ("salary", MONEY),
        ("phone", T.StringType()),
        ("email", T.StringType()),
        ("branch_id", T.LongType()),
        ("address", ADDRESS),
    ),
    "providers": _struct(
        ("provider_id", T.LongType()),
        ("name", T.StringType()),
        ("phone", T.StringType()),
        ("email", T.StringType()),
        ("address", ADDRESS),
    ),
    "models": _struct(
        ("model_id", T.LongType()),
        ("name", T.StringType()),
        ("description", T.StringType()),
        ("list_price", MONEY),
        ("photo", T.StringType()),
        ("brand_id", T.LongType()),
        ("brand_name", T.StringType()),
        ("variants", T.ArrayType(VARIANT)),
    ),
    "stock_levels": _struct(
        ("stock_id", T.LongType()),
        ("branch_id", T.LongType()),
        ("sku_id", T.LongType()),
        ("qty", T.IntegerType()),
    ),
    "shoppers": _struct(
        ("shopper_id", T.LongType()),
        ("first_name", T.StringType()),
        ("surname1", T.StringType()),
        ("surname2", T.StringType()),
        ("birth_date", T.DateType()),
        ("phone", T.StringType()),
        ("sex", T.StringType()),
        ("email", T.StringType()),
        ("address", ADDRESS),
    ),
    "tickets": _struct(
        ("ticket_id", T.LongType()),
        ("sale_date", T.DateType()),
        ("sale_time", T.StringType()),
        ("total", MONEY),
        ("shopper_id", T.LongType()),
        ("seller_id", T.LongType()),
        ("loaded_at", T.TimestampNTZType()),
    ),
    "ticket_lines": _struct(
        ("ticket_id", T.LongType()),
        ("sku_id", T.LongType()),
        ("qty", T.IntegerType()),
        ("subtotal", MONEY),
    ),
    "purchase_orders": _struct(
        ("po_id", T.LongType()),
        ("provider_id", T.LongType()),
        ("order_date", T.DateType()),
        ("status", T.StringType()),
        ("lines", T.ArrayType(ORDER_ITEM)),
    ),
    "po_status_feed": _struct(
        ("po_id", T.LongType()),
        ("seq", T.LongType()),
        ("status", T.StringType()),
        ("event_ts", T.TimestampNTZType()),
        ("actor", T.StringType()),
    ),
    "population_counts": _struct(
        ("sheet_id", T.LongType()),
        ("state_code", T.StringType()),
        ("mun_code", T.StringType()),
        ("year", T.IntegerType()),
        ("header", T.StringType()),
        ("age_label", T.IntegerType()),
        ("men", T.LongType()),
        ("women", T.LongType()),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Kept by the shop system after the tables above were taken; not restored with them.
SCHEMAS |= {
    "stock_log": _struct(
        ("log_id", T.LongType()),
        ("table_name", T.StringType()),
        ("record_id", T.LongType()),
        ("event_ts", T.TimestampNTZType()),
        ("message", T.StringType()),
        ("actor", T.StringType()),
    ),
    "stock_snapshots": _struct(
        ("snapshot_id", T.LongType()),
        ("taken_at", T.TimestampNTZType()),
        ("stock_id", T.LongType()),
        ("qty", T.IntegerType()),
    ),
}

# Growing tables may hold identical repeated rows.  Each entry gives the
# column to hash-partition on and the columns that identify a row.  Rows
# that agree on the identity are identical copies, so keeping one row per
# identity keeps every distinct row once, and Spark still reads only the
# columns a job uses.  Ticket lines have no such identity and are compared
# whole.  Every copy of a row shares the partition column, so no second
# shuffle is needed, and the column is the one later joins and windows use
# (ticket lines by ticket, status events by order).  The fixed reference
# tables hold each key once and are read as they are.
REPEATS: dict[str, tuple[str, tuple[str, ...] | None]] = {
    "shoppers": ("shopper_id", ("shopper_id",)),
    "tickets": ("ticket_id", ("ticket_id",)),
    "ticket_lines": ("ticket_id", None),
    "purchase_orders": ("po_id", ("po_id",)),
    "po_status_feed": ("po_id", ("po_id", "seq")),
    "population_counts": ("sheet_id", ("sheet_id", "age_label")),
    "stock_log": ("record_id", ("record_id", "log_id")),
}

# The five purchase-order statuses, in their declared (enum) order.
ORDER_STATUSES: tuple[str, ...] = ("Pendiente", "Confirmado", "En camino", "Recibido", "Cancelado")
PENDING = "Pendiente"
CONFIRMED = "Confirmado"
IN_TRANSIT = "En camino"
RECEIVED = "Recibido"
CANCELLED = "Cancelado"

# Name of the stock table in the audit log, as the store's log records it.
STOCK_TABLE_LABEL = "inventario_sucursales"
# Audit message pieces, as the store's trigger writes them (note: no space
# after "de").
AUDIT_MESSAGE_PARTS = ("Inventario actualizado. Cantidad cambió de", " a ", " en sucursal ")
