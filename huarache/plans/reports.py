"""The store's business reports.

Each report follows its SQL as written by default; keyword arguments give
the reading its question intends (non-buyers counted, per-order counts,
per-month winners, typed rows, ...).

Plans aggregate the fact tables (tickets, ticket lines, order items) by
their key first and only then join the dimensions, so a hot key -- the
walk-in shopper or the best-selling SKU -- is collapsed by the map-side
partial aggregation before any shuffle.  One-row totals are the only
explicit broadcasts; every other join is left to the planner, whose size
check broadcasts the small dimensions and sort-merges the rest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huarache.functions.numeric import date_after, date_from, days_between, pct_text, round_half_away
from huarache.functions.status import canonical_status
from huarache.functions.text import fold_ci_ai, joined_name, strict_name
from huarache.operators.grouping import best_per_group, ordered_distinct_join, sorted_struct_list, top_per_group
from huarache.schema import CANCELLED
from huarache.sources.tables import RetailTables

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def _placed_shoppers(db: RetailTables) -> DataFrame:
    """Shoppers with a known municipality: shopper_id, mun_code and the municipality's names."""
    return db.shoppers.select("shopper_id", F.col("address.mun_code").alias("mun_code")).join(
        db.municipalities, "mun_code"
    )


# --------------------------------------------------------------------------- spend


def above_average_customers(db: RetailTables, include_non_buyers: bool = False) -> DataFrame:
    """Shoppers whose total ticket spend is strictly above the mean spend.

    As written, the mean is over buyers: shopper ids with a non-null spend in
    tickets, unknown ids and the walk-in shopper included.  With
    ``include_non_buyers`` the mean is over every shopper, a non-buyer
    spending 0, and tickets of unknown ids count nowhere.  The comparison
    ``spend * n > total`` is exact; no rounded mean is formed.
    """
    spend = (
        db.tickets.filter(F.col("total").isNotNull())
        .groupBy("shopper_id")
        .agg(F.sum("total").alias("spend"))
    )
    shoppers = db.shoppers
    if include_non_buyers:
        spend = shoppers.select("shopper_id").join(spend, "shopper_id", "left").select(
            "shopper_id", F.coalesce("spend", F.lit(0).cast(T.DecimalType(22, 2))).alias("spend")
        )
    stats = spend.agg(F.count(F.lit(1)).alias("_n"), F.sum("spend").alias("_total"))
    above = spend.crossJoin(F.broadcast(stats)).filter(F.col("spend") * F.col("_n") > F.col("_total"))
    return (
        above.join(
            shoppers.select(
                "shopper_id",
                joined_name("first_name", "surname1", "surname2").alias("shopper"),
                F.col("address.mun_code").alias("mun_code"),
            ),
            "shopper_id",
        )
        .join(db.municipalities, "mun_code")
        .select(
            "shopper_id",
            "shopper",
            F.col("state_name").alias("state"),
            F.col("mun_name").alias("municipality"),
            F.col("spend").cast(T.DecimalType(22, 2)).alias("spend"),
        )
        .orderBy(F.col("spend").desc(), "shopper_id")
    )


def above_average_customers_all(db: RetailTables) -> DataFrame:
    """Shoppers spending above the mean of all shoppers, non-buyers counted as 0."""
    return above_average_customers(db, include_non_buyers=True)


# --------------------------------------------------------------------------- suppliers


def supplier_cancellations(
    db: RetailTables, as_of: str | dt.date = DEFAULT_AS_OF, days: int = 180, grain: str = "row"
) -> DataFrame:
    """Per provider with a cancelled order: orders, cancellations, percent and recent cancelled units.

    As written (``grain='row'``) an order counts once per item, or once if it
    has no items, and ``pct`` is text sorted as text.  ``grain='order'``
    counts each order once and returns a numeric percent sorted numerically.
    Units are the items of cancelled orders placed at most ``days`` before
    ``as_of`` (later dates included).  Item sums use higher-order functions
    on the item list, so orders are never exploded.
    """
    orders = db.purchase_orders.select(
        "po_id",
        "provider_id",
        "order_date",
        canonical_status("status").alias("status"),
        F.size("lines").alias("n_items"),
        F.aggregate("lines", F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["qty"], F.lit(0))).alias(
            "units"
        ),
    )
    cancelled = F.col("status") == F.lit(CANCELLED)
    recent = F.col("order_date") >= F.lit(date_from(as_of, days))
    weight = F.greatest(F.col("n_items"), F.lit(1)) if grain == "row" else F.lit(1)
    per_provider = (
        orders.groupBy("provider_id")
        .agg(
            F.sum(weight).cast("bigint").alias("orders"),
            F.sum(F.when(cancelled, weight).otherwise(0)).cast("bigint").alias("cancelled"),
            F.sum(F.when(cancelled & recent, F.col("units")).otherwise(0)).cast("bigint").alias("units"),
        )
        .filter(F.col("cancelled") > 0)
    )
    pct = round_half_away(F.col("cancelled") * 100, F.col("orders"), 2)
    out = per_provider.join(db.providers.select("provider_id", F.col("name").alias("provider")), "provider_id")
    if grain == "row":
        return out.select(
            "provider_id", "provider", "orders", "cancelled", pct_text(pct).alias("pct"), "units"
        ).orderBy("pct", "provider_id")
    return out.select(
        "provider_id", "provider", "orders", "cancelled", pct.cast(T.DecimalType(5, 2)).alias("pct"), "units"
    ).orderBy(F.col("pct").desc(), "provider_id")


def supplier_cancellations_by_order(db: RetailTables, as_of: str | dt.date = DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    """Supplier cancellations counted once per order."""
    return supplier_cancellations(db, as_of, days, grain="order")


# --------------------------------------------------------------------------- sellers


def _month_seller_totals(db: RetailTables, year: int) -> DataFrame:
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    # A date range (not YEAR(d) = y) so the filter reaches the Parquet scan.
    tickets = db.table("tickets", where=(F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end)))
    totals = (
        tickets.groupBy(F.month("sale_date").alias("month_no"), "seller_id")
        .agg(F.sum("total").alias("total"))
        .filter(F.col("total").isNotNull())
    )
    sellers = db.sellers.select("seller_id", joined_name("first_name", "surname1", "surname2").alias("seller"))
    return totals.join(sellers, "seller_id").withColumn(
        "month", F.date_format(F.make_date(F.lit(year), F.col("month_no"), F.lit(1)), "MMM")
    )


def monthly_top_sellers(db: RetailTables, year: int = 2025, per_month: bool = False) -> DataFrame:
    """Seller ticket totals per month of ``year`` that equal a monthly maximum.

    As written, a total qualifies when it equals the maximum of *any* month.
    With ``per_month`` only each month's own leaders are kept.
    """
    totals = _month_seller_totals(db, year)
    if per_month:
        return (
            best_per_group(totals, ["month_no"], "total")
            .select(
                F.col("month_no").cast("int").alias("month_no"),
                "month",
                "seller_id",
                "seller",
                F.col("total").cast(T.DecimalType(22, 2)).alias("total"),
            )
            .orderBy("month_no", "seller_id")
        )
    # At most twelve maxima: a bounded broadcast.
    maxima = totals.groupBy("month_no").agg(F.max("total").alias("best"))
    best_values = maxima.select(F.col("best").alias("total")).distinct()
    return (
        totals.join(F.broadcast(best_values), "total", "left_semi")
        .orderBy("month_no", F.col("total").desc(), "seller_id")
        .select("month", "seller", F.col("total").cast(T.DecimalType(22, 2)).alias("total"))
    )


def monthly_top_sellers_per_month(db: RetailTables, year: int = 2025) -> DataFrame:
    """The leading seller or sellers of each month."""
    return monthly_top_sellers(db, year, per_month=True)


# --------------------------------------------------------------------------- shoppers


def repeat_customer_rate(db: RetailTables, measure: str = "tickets") -> DataFrame:
    """Percent of buyers who came back.

    Buyers are the distinct shopper ids in tickets (unknown ids and the
    walk-in shopper included); repeat buyers are those of them in shoppers
    with more than one ticket (``measure='tickets'``, as written) or more
    than one unit bought in total (``measure='units'``).
    """
    tickets = db.tickets
    if measure == "units":
        units = db.ticket_lines.groupBy("ticket_id").agg(F.sum("qty").alias("units"))
        per = (
            tickets.select("ticket_id", "shopper_id")
            .join(units, "ticket_id", "left")
            .groupBy("shopper_id")
            .agg(F.sum("units").alias("m"))
        )
    else:
        per = tickets.groupBy("shopper_id").agg(F.count(F.lit(1)).alias("m"))
    known = db.shoppers.select("shopper_id", F.lit(True).alias("_known"))
    counts = per.join(known, "shopper_id", "left").agg(
        F.count_if(F.col("_known").isNotNull() & (F.col("m") > 1)).alias("repeat_buyers"),
        F.count(F.lit(1)).alias("buyers"),
    )
    return counts.select(
        "repeat_buyers",
        "buyers",
        round_half_away(F.col("repeat_buyers") * 100, F.col("buyers"), 4).cast("double").alias("pct"),
    )


def repeat_customer_rate_units(db: RetailTables) -> DataFrame:
    """Percent of buyers with more than one pair bought in total."""
    return repeat_customer_rate(db, measure="units")


def multi_branch_customers(db: RetailTables) -> DataFrame:
    """Shoppers who bought at more than one branch, with the branch names in id order."""
    # Repeated deliveries cannot change which pairs occur, so the raw table will do.
    visits = (
        db.raw("tickets").select("shopper_id", "seller_id").distinct()
        .join(db.sellers.select("seller_id", "branch_id"), "seller_id")
        .select("shopper_id", "branch_id")
        .distinct()
        .join(db.branches.select("branch_id", F.col("name").alias("branch")), "branch_id")
    )
    per = (
        visits.groupBy("shopper_id")
        .agg(
            F.count(F.lit(1)).alias("branches"),
            ordered_distinct_join("branch_id", "branch", "; ").alias("branch_names"),
        )
        .filter(F.col("branches") > 1)
    )
    return (
        per.join(
            db.shoppers.select("shopper_id", strict_name("first_name", "surname1", "surname2").alias("shopper")),
            "shopper_id",
        )
        .select("shopper_id", "shopper", "branches", "branch_names")
        .orderBy(F.col("branches").desc(), "shopper_id")
    )


def churn_risk_customers(
    db: RetailTables, as_of: str | dt.date = DEFAULT_AS_OF, days: int = 90, include_non_buyers: bool = False
) -> DataFrame:
    """Shoppers whose last purchase is more than ``days`` before ``as_of``.

    As written, shoppers who never bought drop out; ``include_non_buyers``
    keeps them with missing dates, listed first.
    """
    # Repeated deliveries cannot change a maximum, so the raw table will do.
    last = db.raw("tickets").groupBy("shopper_id").agg(F.max("sale_date").alias("last_purchase"))
    shoppers = db.shoppers.select("shopper_id", strict_name("first_name", "surname1").alias("shopper"))
    joined = shoppers.join(last, "shopper_id", "left" if include_non_buyers else "inner").withColumn(
        "days", days_between(as_of, "last_purchase").cast("int")
    )
    keep = F.col("days") > days
    if include_non_buyers:
        keep = keep | F.col("days").isNull()
    return (
        joined.filter(keep)
        .select("shopper_id", "shopper", "last_purchase", "days")
        .orderBy(F.col("days").desc_nulls_first(), "shopper_id")
    )


def churn_risk_with_non_buyers(db: RetailTables, as_of: str | dt.date = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Churn risk including shoppers who never bought."""
    return churn_risk_customers(db, as_of, days, include_non_buyers=True)


# --------------------------------------------------------------------------- stock


def _recently_sold_skus(db: RetailTables, as_of: str | dt.date, days: int) -> DataFrame:
    """SKUs whose lines on tickets dated less than ``days`` before ``as_of`` sum to positive units."""
    recent = db.table("tickets", where=F.col("sale_date") >= F.lit(date_after(as_of, days))).select("ticket_id")
    return (
        db.ticket_lines.select("ticket_id", "sku_id", "qty")
        .join(recent, "ticket_id")
        .groupBy("sku_id")
        .agg(F.sum("qty").alias("_units"))
        .filter(F.col("_units") > 0)
        .select("sku_id")
    )


def dead_stock(
    db: RetailTables, as_of: str | dt.date = DEFAULT_AS_OF, days: int = 180, min_quantity: int | None = None
) -> DataFrame:
    """Models with stock rows at the largest quantity whose SKUs did not sell lately.

    As written a row qualifies at exactly the largest quantity in stock;
    ``min_quantity`` instead admits rows holding at least that many pieces.
    Models are grouped by name ignoring case and accents and named after
    the group's lowest model id.  ``variants`` lists (size, colour) of every
    qualifying stock row (one per branch), sorted.
    """
    stock = db.stock_levels.select("sku_id", "qty").join(
        db.skus.select("sku_id", "model_id", "model", "size", "colour"), "sku_id"
    )
    if min_quantity is None:
        top = stock.agg(F.max("qty").alias("_top"))
        candidates = stock.crossJoin(F.broadcast(top)).filter(F.col("qty") == F.col("_top")).drop("_top")
    else:
        candidates = stock.filter(F.col("qty") >= min_quantity)
    unsold = candidates.join(_recently_sold_skus(db, as_of, days), "sku_id", "left_anti")
    return unsold.groupBy(fold_ci_ai("model").alias("_key")).agg(
        F.min(F.struct("model_id", "model"))["model"].alias("model"),
        sorted_struct_list("size", "colour").alias("variants"),
        F.sum("qty").cast("bigint").alias("stock"),
    ).select("model", "variants", "stock").orderBy("model")


def dead_stock_min_quantity(
    db: RetailTables, as_of: str | dt.date = DEFAULT_AS_OF, days: int = 180, min_quantity: int = 30
) -> DataFrame:
    """Dead stock among rows holding at least ``min_quantity`` pieces."""
    return dead_stock(db, as_of, days, min_quantity=min_quantity)


def overstock_by_size(db: RetailTables, threshold: int = 5, labelled: bool = False) -> DataFrame:
    """Per shoe size: stock, units sold, stock-to-sales ratio and a risk label.

    As written the size label comes from the sales side (missing for an
    unsold size) and the risk compares the rounded ratio.  ``labelled``
    always names the size and compares the exact ratio.
    """
    skus = db.skus.select("sku_id", "size_id", "size")
    stock = (
        db.stock_levels.select("sku_id", "qty")
        .join(skus, "sku_id")
        .groupBy("size_id")
        .agg(F.sum("qty").alias("stock_total"), F.max("size").alias("_stock_size"))
    )
    sold = (
        db.ticket_lines.groupBy("sku_id")
        .agg(F.sum("qty").alias("_units"))
        .join(skus, "sku_id")
        .groupBy("size_id")
        .agg(F.sum("_units").alias("units_sold"), F.max("size").alias("_sold_size"))
    )
    joined = stock.join(sold, "size_id", "left")
    no_sales = F.col("units_sold").isNull() | (F.col("units_sold") == 0)
    ratio = F.when(no_sales, F.lit(None)).otherwise(round_half_away("stock_total", "units_sold", 2)).cast(
        T.DecimalType(20, 2)
    )
    joined = joined.withColumn("ratio", ratio)
    if labelled:
        size = F.col("_stock_size")
        exact_above = F.when(
            F.col("units_sold") > 0, F.col("stock_total") > F.col("units_sold") * threshold
        ).otherwise(F.col("stock_total") < F.col("units_sold") * threshold)
        risk = F.when(no_sales, "SIN DATOS").when(exact_above, "ALTO RIESGO").otherwise("BAJO RIESGO")
    else:
        size = F.col("_sold_size")
        risk = (
            F.when(F.col("ratio").isNull(), "SIN DATOS")
            .when(F.col("ratio") > threshold, "ALTO RIESGO")
            .otherwise("BAJO RIESGO")
        )
    return joined.select(
        F.col("size_id").cast("int").alias("size_id"),
        size.cast(T.DecimalType(3, 1)).alias("size"),
        F.col("units_sold").cast("bigint").alias("units_sold"),
        F.col("stock_total").cast("bigint").alias("stock_total"),
        "ratio",
        risk.alias("risk"),
    ).orderBy(F.col("ratio").desc_nulls_last(), "size_id")


def overstock_by_size_labelled(db: RetailTables, threshold: int = 5) -> DataFrame:
    """Overstock by size with the size always named and the exact ratio compared."""
    return overstock_by_size(db, threshold, labelled=True)


# --------------------------------------------------------------------------- best sellers

_CATEGORIES = (("Modelo", "model_id", "model"), ("Talla", "size_id", "size"), ("Color", "colour_id", "colour"))


def _units_by_attribute(db: RetailTables) -> DataFrame:
    """category, section, id, name, units, pct (numeric) for every model, size and colour sold.

    Lines are summed per SKU first; one grouping-sets aggregation then sums
    those totals per model, per size and per colour in a single pass.
    """
    per_sku = db.ticket_lines.groupBy("sku_id").agg(F.sum("qty").alias("_units"))
    all_units = per_sku.agg(F.sum("_units").alias("_all"))
    sold = per_sku.join(db.skus, "sku_id")
    grouped = sold.groupingSets([["model_id"], ["size_id"], ["colour_id"]], "model_id", "size_id", "colour_id").agg(
        F.sum("_units").alias("units"),
        F.max("model").alias("_model"),
        F.max("size").alias("_size"),
        F.max("colour").alias("_colour"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id has a bit set for every grouping column left out of the set.
    section = F.when(F.col("_gid") == 3, 0).when(F.col("_gid") == 5, 1).otherwise(2)
    labelled = grouped.withColumn("section", section).select(
        F.element_at(F.array(*[F.lit(c[0]) for c in _CATEGORIES]), F.col("section") + 1).alias("category"),
        "section",
        F.when(F.col("section") == 0, F.col("model_id"))
        .when(F.col("section") == 1, F.col("size_id"))
        .otherwise(F.col("colour_id"))
        .cast("bigint")
        .alias("id"),
        F.when(F.col("section") == 0, F.col("_model"))
        .when(F.col("section") == 1, F.col("_size").cast("string"))
        .otherwise(F.col("_colour"))
        .alias("name"),
        F.col("units").cast("bigint").alias("units"),
    )
    return labelled.crossJoin(F.broadcast(all_units)).withColumn(
        "pct", round_half_away(F.col("units") * 100, F.col("_all"), 2).cast(T.DecimalType(5, 2))
    ).drop("_all")


def top_sellers_by_attribute(db: RetailTables, k: int = 5, typed: bool = False) -> DataFrame:
    """Top ``k`` models, sizes and colours by units sold with their share of all units.

    As written the sections are ranked by the percent *text* ('9.50%' ranks
    above '10.20%') and stacked as text rows with a blank row between
    sections.  ``typed`` ranks by units and returns typed rows.
    """
    units = _units_by_attribute(db)
    if typed:
        top = top_per_group(units, ["category"], [F.col("units").desc(), F.col("id")], k)
        return top.select(
            "category", F.col("rank").cast("int").alias("rank"), "id", "name", "units", "pct"
        ).orderBy("section", "rank")
    units = units.withColumn("pct_text", pct_text("pct"))
    top = top_per_group(units, ["category"], [F.col("pct_text").desc(), F.col("id")], k)
    rows = top.select(
        (F.col("section") * (k + 1) + F.col("rank")).cast("int").alias("row_no"),
        "category",
        F.col("id").cast("string").alias("id"),
        "name",
        F.col("units").cast("string").alias("units"),
        F.col("pct_text").alias("pct"),
    )
    spark = db.spark
    blanks = spark.range(1, len(_CATEGORIES)).select(
        (F.col("id") * (k + 1)).cast("int").alias("row_no"),
        *[F.lit("").alias(c) for c in ("category", "id", "name", "units", "pct")],
    )
    return rows.unionByName(blanks).orderBy("row_no")


def top_sellers_by_attribute_typed(db: RetailTables, k: int = 5) -> DataFrame:
    """Top sellers by attribute as typed, numerically ranked rows."""
    return top_sellers_by_attribute(db, k, typed=True)


# --------------------------------------------------------------------------- margins


def _model_units(db: RetailTables) -> tuple[DataFrame, DataFrame]:
    per_model = (
        db.ticket_lines.groupBy("sku_id")
        .agg(F.sum("qty").alias("_units"))
        .join(db.skus.select("sku_id", "model_id"), "sku_id")
        .groupBy("model_id")
        .agg(F.sum("_units").alias("model_units"))
        .filter(F.col("model_units").isNotNull())
    )
    all_units = db.ticket_lines.agg(F.sum("qty").alias("_all"))
    return per_model, all_units


def _priced_items(db: RetailTables) -> DataFrame:
    return (
        db.order_items.select("po_id", "stock_id", "qty", "unit_cost")
        .join(db.stock_levels.select("stock_id", "sku_id"), "stock_id")
        .join(db.skus.select("sku_id", "model_id", "model", "list_price"), "sku_id")
    )


def margin_ranking(db: RetailTables, k: int = 10, highest: bool = True, grain: str = "item") -> DataFrame:
    """Purchase items (or models) ranked by markup of list price over cost.

    ``grain='item'`` (as written) ranks order items of any status, so a
    model may repeat; ``grain='model'`` ranks models by their
    quantity-weighted mean cost.  Only models with units sold take part.
    ``margin = (price - cost) / cost * 100``, missing when cost is 0.
    """
    per_model, all_units = _model_units(db)
    items = _priced_items(db).join(per_model, "model_id")
    if grain == "model":
        grouped = items.groupBy("model_id").agg(
            F.max("model").alias("model"),
            F.max("list_price").alias("price"),
            F.sum(F.col("qty") * F.col("unit_cost")).alias("_spent"),
            F.sum("qty").alias("_qty"),
            F.max("model_units").alias("model_units"),
        )
        cost = F.when(F.col("_qty") != 0, F.col("_spent").cast("double") / F.col("_qty").cast("double"))
        margin = F.when(F.col("cost") != 0, (F.col("price").cast("double") - F.col("cost")) / F.col("cost") * 100)
        out = (
            grouped.withColumn("cost", cost)
            .crossJoin(F.broadcast(all_units))
            .select(
                "model_id",
                "model",
                "cost",
                "price",
                margin.alias("margin"),
                (F.col("model_units").cast("double") * 100 / F.col("_all").cast("double")).alias("sales_pct"),
            )
        )
        order = [F.col("margin").desc_nulls_last() if highest else F.col("margin").asc_nulls_first(), F.col("model_id")]
        return out.orderBy(*order).limit(k)
    items = items.crossJoin(F.broadcast(all_units))
    margin = F.when(
        F.col("unit_cost") != 0, ((F.col("list_price") - F.col("unit_cost")) / F.col("unit_cost") * 100).cast("double")
    )
    out = items.select(
        "model_id",
        "model",
        F.col("unit_cost").alias("cost"),
        F.col("list_price").alias("price"),
        margin.alias("margin"),
        pct_text(round_half_away(F.col("model_units") * 100, F.col("_all"), 2)).alias("sales_pct"),
        "po_id",
        "stock_id",
    )
    first = F.col("margin").desc_nulls_last() if highest else F.col("margin").asc_nulls_first()
    return (
        out.orderBy(first, "model_id", "po_id", "stock_id")
        .limit(k)
        .select("model_id", "model", "cost", "price", "margin", "sales_pct")
    )


def highest_margin(db: RetailTables, k: int = 10) -> DataFrame:
    """The ``k`` purchase-order items with the highest markup of list price over cost, with their model's share of units sold."""
    return margin_ranking(db, k, highest=True)


def lowest_margin(db: RetailTables, k: int = 10) -> DataFrame:
    """The ``k`` purchase-order items with the lowest markup (missing margins first), with their model's share of units sold."""
    return margin_ranking(db, k, highest=False)


def highest_margin_by_model(db: RetailTables, k: int = 10) -> DataFrame:
    """The ``k`` models with the highest markup over their quantity-weighted purchase cost."""
    return margin_ranking(db, k, highest=True, grain="model")


def lowest_margin_by_model(db: RetailTables, k: int = 10) -> DataFrame:
    """The ``k`` models with the lowest markup over their quantity-weighted purchase cost (missing margins first)."""
    return margin_ranking(db, k, highest=False, grain="model")


# --------------------------------------------------------------------------- geography


def customer_share(
    db: RetailTables,
    state: str = "09",
    exclude: Sequence[str] | str | None = None,
    as_written: bool = True,
) -> DataFrame:
    """Shoppers per municipality as a share of the shoppers living in ``state``.

    As written every municipality with shoppers is listed, whatever its
    state, and the share is a fraction printed with '%' and sorted as text.
    With ``as_written=False`` only the state's municipalities are listed
    with a numeric percent.  ``exclude`` drops municipalities (codes
    compared as text) from numerator and denominator; ``'branches'`` drops
    every municipality where a branch stands.
    """
    placed = _placed_shoppers(db)
    if exclude == "branches":
        branch_muns = db.branches.select(F.col("address.mun_code").alias("mun_code")).distinct()
        placed = placed.join(branch_muns, "mun_code", "left_anti")
    elif exclude:
        placed = placed.filter(~F.col("mun_code").isin([str(c) for c in exclude]))
    counts = placed.groupBy("mun_code", "mun_name", "state_code").agg(F.count(F.lit(1)).alias("shoppers"))
    denominator = counts.filter(F.col("state_code") == state).agg(F.sum("shoppers").alias("_den"))
    shares = counts.crossJoin(F.broadcast(denominator))
    if as_written:
        return shares.select(
            "mun_code",
            "mun_name",
            "shoppers",
            pct_text(round_half_away("shoppers", "_den", 2)).alias("pct"),
        ).orderBy(F.col("pct").desc(), "mun_code")
    return (
        shares.filter(F.col("state_code") == state)
        .select(
            "mun_code",
            "mun_name",
            "shoppers",
            round_half_away(F.col("shoppers") * 100, "_den", 2).cast(T.DecimalType(5, 2)).alias("pct"),
        )
        .orderBy(F.col("pct").desc(), "mun_code")
    )


def customer_share_by_municipality(db: RetailTables, state: str = "09") -> DataFrame:
    """Shoppers per municipality over the shoppers of ``state``, as a fraction shown with '%' (as written)."""
    return customer_share(db, state)


def customer_share_without_branches(
    db: RetailTables, state: str = "09", exclude: Sequence[str] = ("09010", "09017")
) -> DataFrame:
    """The as-written share by municipality without the listed municipalities (those of the first two branches)."""
    return customer_share(db, state, exclude=exclude)


def customer_share_in_state(db: RetailTables, state: str = "09") -> DataFrame:
    """Percent of ``state``'s shoppers living in each of its municipalities."""
    return customer_share(db, state, as_written=False)


def customer_share_excluding_branch_municipalities(db: RetailTables, state: str = "09") -> DataFrame:
    """Percent of ``state``'s shoppers per municipality, leaving out every municipality where a branch stands."""
    return customer_share(db, state, exclude="branches", as_written=False)

