"""Hand-made edge cases of the reports, in their as-written and corrected readings."""

import datetime as dt
from decimal import Decimal as D

from builders import (
    branch,
    db_of,
    item,
    line,
    model,
    municipality,
    order,
    provider,
    seller,
    shopper,
    stock,
    ticket,
    variant,
)

from huarache.plans import reports

AS_OF = dt.date(2026, 1, 1)


def test_above_average_uses_buyers_mean(spark):
    db = db_of(
        spark,
        municipalities=[municipality("09002")],
        shoppers=[shopper(i) for i in range(1, 6)],
        tickets=[ticket(1, 1, 10), ticket(2, 2, 20), ticket(3, 3, 30), ticket(4, 4, None)],
    )
    rows = reports.above_average_customers(db).collect()
    assert [(r.shopper_id, r.spend) for r in rows] == [(3, D("30.00"))]
    rows = reports.above_average_customers_all(db).collect()
    assert [(r.shopper_id, r.spend) for r in rows] == [(3, D("30.00")), (2, D("20.00"))]


def test_above_average_counts_unknown_buyers_and_repeats_once(spark):
    db = db_of(
        spark,
        municipalities=[municipality("09002")],
        shoppers=[shopper(1), shopper(1), shopper(2)],
        tickets=[ticket(1, 1, 100), ticket(1, 1, 100), ticket(2, 2, 10), ticket(3, 99, 10)],
    )
    rows = reports.above_average_customers(db).collect()
    assert [(r.shopper_id, r.spend, r.shopper) for r in rows] == [(1, D("100.00"), "Luis Lopez Diaz")]


def test_supplier_cancellations_row_and_order_grain(spark):
    recent = AS_OF - dt.timedelta(days=180)
    db = db_of(
        spark,
        providers=[provider(1), provider(2)],
        purchase_orders=[
            order(1, "Cancelado", [item(1, 2), item(2, 3), item(3, 4)], provider_id=1, order_date=recent),
            order(2, "Recibido", [item(1, 1)], provider_id=1),
            order(3, " cancelado", [], provider_id=2, order_date=dt.date(2025, 12, 1)),
        ],
    )
    rows = {r.provider_id: r for r in reports.supplier_cancellations(db).collect()}
    assert (rows[1].orders, rows[1].cancelled, rows[1].pct, rows[1].units) == (4, 3, "75.00%", 9)
    assert (rows[2].orders, rows[2].cancelled, rows[2].pct, rows[2].units) == (1, 1, "100.00%", 0)
    by_order = {r.provider_id: r for r in reports.supplier_cancellations_by_order(db).collect()}
    assert (by_order[1].orders, by_order[1].cancelled, by_order[1].pct) == (2, 1, D("50.00"))


def test_pct_text_sorts_as_text(spark):
    db = db_of(
        spark,
        providers=[provider(1), provider(2)],
        purchase_orders=[order(1, "Cancelado", provider_id=1)]
        + [order(10 + i, "Recibido", provider_id=1) for i in range(9)]
        + [order(30, "Cancelado", provider_id=2), order(31, "Recibido", provider_id=2)],
    )
    pcts = [r.pct for r in reports.supplier_cancellations(db).collect()]
    assert pcts == ["10.00%", "50.00%"]


def test_monthly_top_sellers_as_written_and_per_month(spark):
    db = db_of(
        spark,
        sellers=[seller(1), seller(2), seller(3)],
        tickets=[
            ticket(1, 1, 100, dt.date(2025, 1, 5), seller_id=1),
            ticket(2, 1, 80, dt.date(2025, 1, 6), seller_id=2),
            ticket(3, 1, 80, dt.date(2025, 2, 6), seller_id=3),
            ticket(4, 1, 50, dt.date(2025, 2, 7), seller_id=1),
            ticket(5, 1, 500, dt.date(2024, 2, 7), seller_id=1),
        ],
    )
    rows = [(r.month, r.total) for r in reports.monthly_top_sellers(db).collect()]
    assert rows == [("Jan", D("100.00")), ("Jan", D("80.00")), ("Feb", D("80.00"))]
    per = [(r.month_no, r.seller_id) for r in reports.monthly_top_sellers_per_month(db).collect()]
    assert per == [(1, 1), (2, 3)]


def test_repeat_rate_tickets_and_units(spark):
    db = db_of(spark, shoppers=[shopper(1)], tickets=[ticket(1, 1, 10)], ticket_lines=[line(1, 5, 5)])
    assert reports.repeat_customer_rate(db).first().pct == 0.0
    assert reports.repeat_customer_rate_units(db).first().pct == 100.0


def test_repeat_rate_rounds_to_four_places(spark):
    db = db_of(
        spark,
        shoppers=[shopper(i) for i in range(1, 4)],
        tickets=[ticket(1, 1, 1), ticket(2, 1, 1), ticket(3, 2, 1), ticket(4, 3, 1)],
    )
    row = reports.repeat_customer_rate(db).first()
    assert (row.repeat_buyers, row.buyers, row.pct) == (1, 3, 33.3333)


def test_multi_branch_names_in_branch_order(spark):
    db = db_of(
        spark,
        shoppers=[shopper(1)],
        branches=[branch(1, "Sur"), branch(2, "Norte")],
        sellers=[seller(10, 1), seller(20, 2)],
        tickets=[ticket(1, 1, 5, seller_id=20), ticket(2, 1, 5, seller_id=10), ticket(3, 1, 5, seller_id=20), ticket(4, 1, 5, seller_id=10)],
    )
    row = reports.multi_branch_customers(db).first()
    assert (row.branches, row.branch_names) == (2, "Sur; Norte")


def test_churn_risk_boundary_and_non_buyers(spark):
    db = db_of(
        spark,
        shoppers=[shopper(1), shopper(2), shopper(3)],
        tickets=[ticket(1, 1, 5, AS_OF - dt.timedelta(days=90)), ticket(2, 2, 5, AS_OF - dt.timedelta(days=91))],
    )
    assert [(r.shopper_id, r.days) for r in reports.churn_risk_customers(db).collect()] == [(2, 91)]
    assert [(r.shopper_id, r.days) for r in reports.churn_risk_with_non_buyers(db).collect()] == [(3, None), (2, 91)]


def test_overstock_rounding_and_unsold_size(spark):
    db = db_of(
        spark,
        models=[model(1, "Botín", variants=[variant(1, 1, "7.0"), variant(2, 2, "8.0"), variant(3, 3, "9.0")])],
        stock_levels=[stock(1, 1, 5004), stock(2, 2, 5005), stock(3, 3, 7)],
        ticket_lines=[line(1, 1, 1000), line(2, 2, 1000)],
    )
    rows = {r.size_id: r for r in reports.overstock_by_size(db).collect()}
    assert (rows[1].ratio, rows[1].risk) == (D("5.00"), "BAJO RIESGO")
    assert (rows[2].ratio, rows[2].risk) == (D("5.01"), "ALTO RIESGO")
    assert (rows[3].size, rows[3].ratio, rows[3].risk) == (None, None, "SIN DATOS")
    labelled = {r.size_id: r for r in reports.overstock_by_size_labelled(db).collect()}
    assert labelled[1].risk == "ALTO RIESGO"
    assert labelled[3].size == D("9.0")


def test_top_sellers_rank_by_text_and_blank_rows(spark):
    variants = [variant(i, i, "7.0", i, f"C{i}") for i in range(1, 4)]
    db = db_of(
        spark,
        models=[model(1, "A", variants=variants[:1]), model(2, "B", variants=variants[1:2]), model(3, "C", variants=variants[2:])],
        ticket_lines=[line(1, 1, 95), line(2, 2, 102), line(3, 3, 803)],
    )
    rows = reports.top_sellers_by_attribute(db).collect()
    models = [r.pct for r in rows if r.category == "Modelo"]
    assert models == ["9.50%", "80.30%", "10.20%"]
    assert [r.row_no for r in rows if r.category == ""] == [6, 12]
    assert all(r.id == "" and r.pct == "" for r in rows if r.category == "")
    typed = [(r.rank, r.id, r.pct) for r in reports.top_sellers_by_attribute_typed(db).collect() if r.category == "Modelo"]
    assert typed == [(1, 3, D("80.30")), (2, 2, D("10.20")), (3, 1, D("9.50"))]


def test_margins_zero_cost_negative_and_unsold(spark):
    db = db_of(
        spark,
        models=[
            model(1, "A", "100.00", [variant(1)]),
            model(2, "B", "100.00", [variant(2)]),
            model(3, "C", "100.00", [variant(3)]),
        ],
        stock_levels=[stock(1, 1, 1), stock(2, 2, 1), stock(3, 3, 1)],
        ticket_lines=[line(1, 1, 1), line(1, 2, 3)],
        purchase_orders=[order(1, "Cancelado", [item(1, 1, "0.00"), item(2, 1, "125.00"), item(3, 1, "10.00")])],
    )
    low = reports.lowest_margin(db).collect()
    assert [(r.model_id, r.margin) for r in low] == [(1, None), (2, -20.0)]
    assert [r.sales_pct for r in low] == ["25.00%", "75.00%"]
    high = reports.highest_margin(db).collect()
    assert [r.model_id for r in high] == [2, 1]


def test_customer_share_fraction_as_written(spark):
    db = db_of(
        spark,
        municipalities=[municipality("09002"), municipality("09003"), municipality("01001")],
        shoppers=[shopper(1, mun_code="09002"), shopper(2, mun_code="09003"), shopper(3, mun_code="09003"),
                  shopper(4, mun_code="09003"), shopper(5, mun_code="01001"), shopper(6, addr=None)],
    )
    rows = {r.mun_code: r.pct for r in reports.customer_share_by_municipality(db).collect()}
    assert rows == {"09002": "0.25%", "09003": "0.75%", "01001": "0.25%"}
    in_state = {r.mun_code: r.pct for r in reports.customer_share_in_state(db).collect()}
    assert in_state == {"09002": D("25.00"), "09003": D("75.00")}


def test_dead_stock_groups_names_ignoring_accents(spark):
    db = db_of(
        spark,
        models=[model(1, "Botín", variants=[variant(1, 1, "7.0")]), model(2, "BOTIN", variants=[variant(2, 2, "8.0")]),
                model(3, "Tenis", variants=[variant(3, 3, "9.0")])],
        stock_levels=[stock(1, 1, 40), stock(2, 2, 40, branch_id=2), stock(3, 3, 40)],
        tickets=[ticket(1, 1, 5, AS_OF - dt.timedelta(days=179)), ticket(2, 1, 5, AS_OF - dt.timedelta(days=180))],
        ticket_lines=[line(1, 3, 1), line(2, 1, 1)],
    )
    rows = reports.dead_stock(db).collect()
    assert len(rows) == 1
    assert rows[0].model == "Botín" and rows[0].stock == 80
    assert [(v.size, v.colour) for v in rows[0].variants] == [(D("7.0"), "Negro"), (D("8.0"), "Negro")]
