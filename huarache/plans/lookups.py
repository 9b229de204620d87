"""Lookups the store ran as a stored procedure, a function and a view.

Each is re-aimed at whole tables: the address function formats every
shopper's address in one join instead of one lookup per call, and the
search procedure filters the small product dimensions before joining the
stock table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huarache.functions.numeric import round_half_away
from huarache.functions.text import fold_ci_ai, fold_sql, like_ci_ai
from huarache.sources.tables import RetailTables

PRODUCT_SALES_VIEW = "product_sales_stats"


def search_stock(db: RetailTables, model: str | None = "botin", colour: str | None = "", size: str | None = "2") -> DataFrame:
    """Stock per branch of every SKU whose model name, colour and size text contain the terms.

    Matching ignores case and accents; '%' and '_' in a term are wildcards,
    '' matches every value and ``None`` matches nothing.  The size text has
    one decimal, so '2' matches 2.0, 2.5, 12.0 and 12.5.  Rows with zero
    quantity are kept.
    """
    wanted = db.skus.filter(
        like_ci_ai("model", model) & like_ci_ai("colour", colour) & like_ci_ai(F.col("size").cast("string"), size)
    ).select("sku_id", "model", "colour", "size")
    return (
        db.stock_levels.select("sku_id", "branch_id", "qty")
        .join(wanted, "sku_id")
        .join(db.branches.select("branch_id", F.col("name").alias("branch")), "branch_id")
        .select("model", "colour", "size", F.col("qty").alias("quantity"), "branch")
        .orderBy("model", "colour", "size", "branch")
    )


def customer_address(db: RetailTables, ids: DataFrame | None = None) -> DataFrame:
    """The full postal address line of every shopper (or of the ids in ``ids``).

    ``street ext_no[ Int.n], neighbourhood, CP postcode, municipality,
    state``; an interior number that is missing or '' is left out, other
    missing parts are skipped.  The address is missing when the shopper has
    no address, its municipality is unknown, or the id is not a shopper.
    """
    shoppers = db.shoppers.select("shopper_id", "address")
    if ids is not None:
        shoppers = ids.select("shopper_id").join(shoppers, "shopper_id", "left")
    a = F.col("address")
    interior = F.when(a["int_no"].isNotNull() & (a["int_no"] != ""), F.concat(F.lit("Int."), a["int_no"]))
    street_line = F.concat_ws(" ", a["street"], a["ext_no"], interior)
    line = F.concat_ws(
        ", ",
        street_line,
        a["neighbourhood"],
        F.concat(F.lit("CP "), a["postcode"]),
        F.col("mun_name"),
        F.col("state_name"),
    )
    muns = db.municipalities.select("mun_code", "mun_name", "state_name", F.lit(True).alias("_known"))
    return (
        shoppers.join(muns, a["mun_code"] == muns["mun_code"], "left")
        .select("shopper_id", F.when(a.isNotNull() & F.col("_known"), line).alias("address"))
    )


def product_sales_stats(db: RetailTables, register: bool = True, only: DataFrame | None = None) -> DataFrame:
    """Sales statistics of every SKU, sold or not, registered as a temporary view.

    ``only(sku_id)``, a small table, limits the SKUs before any ticket is looked up.

    Lines are first summed per (SKU, ticket), then joined to their ticket's
    date and summed per SKU, so the best-selling SKU is reduced map-side.
    Lines of unknown tickets count in units and tickets but carry no date.
    """
    lines, skus = db.ticket_lines, db.skus
    if only is not None:
        lines, skus = (t.join(only, "sku_id", "left_semi") for t in (lines, skus))
    per_ticket = lines.groupBy("sku_id", "ticket_id").agg(F.sum("qty").alias("_units"))
    dated = per_ticket.join(db.tickets.select("ticket_id", "sale_date"), "ticket_id", "left")
    per_sku = dated.groupBy("sku_id").agg(
        F.sum("_units").alias("_u"),
        F.count(F.lit(1)).alias("_t"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    units = F.coalesce(F.col("_u"), F.lit(0)).cast("bigint")
    tickets = F.coalesce(F.col("_t"), F.lit(0)).cast("bigint")
    out = (
        skus.select("sku_id", "model", "colour", "size")
        .join(per_sku, "sku_id", "left")
        .select(
            "sku_id",
            "model",
            "colour",
            "size",
            units.alias("units"),
            tickets.alias("tickets"),
            F.coalesce(round_half_away(units, tickets, 4).cast("double"), F.lit(0.0)).alias("units_per_ticket"),
            "first_sale",
            "last_sale",
        )
    )
    if register:
        out.createOrReplaceTempView(PRODUCT_SALES_VIEW)
    return out


def best_selling_products(db: RetailTables, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with the most units sold, ties by smaller sku_id."""
    sold = db.ticket_lines.groupBy("sku_id").agg(F.sum("qty").alias("_units"))
    units = F.coalesce("_units", F.lit(0)).desc()
    best = db.skus.select("sku_id").join(sold, "sku_id", "left").orderBy(units, "sku_id").limit(k).select("sku_id")
    return product_sales_stats(db, register=False, only=best).orderBy(F.col("units").desc(), "sku_id")


def order_stock_status(db: RetailTables, po_ids: DataFrame | None = None) -> DataFrame:
    """Each purchase-order item beside the current quantity of its stock row.

    ``po_ids`` (a DataFrame with ``po_id``) limits the orders; by default
    every order is shown.  Items naming unknown stock rows drop out.
    """
    items = db.order_items
    if po_ids is not None:
        items = items.join(po_ids.select("po_id").distinct(), "po_id", "left_semi")
    return items.join(db.stock_levels.select("stock_id", F.col("qty").alias("on_hand")), "stock_id").select(
        "order_date", "stock_id", "po_id", F.col("qty").alias("ordered"), "status", "on_hand"
    )


def register_routines(db: RetailTables) -> None:
    """Let SQL statements of the session call the stock search and the address line with their own arguments.

    ``SELECT * FROM find_stock('botin', '', '2')`` searches as ``search_stock``
    does, and ``postal_address(shopper_id)`` is a shopper's address line. Inside
    a statement both are planned as joins, not as one search for each call.
    """
    products = db.skus.select(
        "sku_id", "model", "colour", "size", fold_ci_ai("model").alias("model_key"), fold_ci_ai("colour").alias("colour_key")
    )
    branches = db.branches.select("branch_id", F.col("name").alias("branch"))
    stock = db.stock_levels.join(products, "sku_id").join(branches, "branch_id")
    stock.createOrReplaceTempView("searchable_stock")
    customer_address(db).createOrReplaceTempView("shopper_addresses")
    contains = lambda key, term: f"{key} LIKE concat('%', replace({fold_sql(term)}, r'\\', r'\\\\'), '%')"
    db.spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION find_stock(model_term STRING, colour_term STRING, size_term STRING)
        RETURNS TABLE (model STRING, colour STRING, size DECIMAL(3,1), quantity INT, branch STRING)
        RETURN SELECT model, colour, size, qty, branch FROM searchable_stock
        WHERE {contains("model_key", "model_term")} AND {contains("colour_key", "colour_term")}
          AND {contains("CAST(size AS STRING)", "size_term")}""")
    db.spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION postal_address(id BIGINT) RETURNS STRING
        RETURN (SELECT max(address) FROM shopper_addresses WHERE shopper_id = id)""")


def addresses_by_routine(db: RetailTables) -> DataFrame:
    """Every buyer's id and address line, asked for in SQL with ``postal_address``."""
    register_routines(db)
    db.raw("tickets").select("shopper_id").distinct().createOrReplaceTempView("buyers")
    return db.spark.sql("SELECT shopper_id, postal_address(shopper_id) AS address FROM buyers")
