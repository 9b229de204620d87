"""The search procedure, the address function and the sales view on hand-made rows."""

import datetime as dt
from decimal import Decimal as D

from builders import address, branch, db_of, line, model, municipality, shopper, stock, ticket, variant

from huarache.plans import lookups


def test_search_terms_fold_accents_and_match_size_text(spark):
    db = db_of(
        spark,
        models=[
            model(1, "Botín Roma", variants=[variant(1, 2, "2.5"), variant(2, 21, "12.0"), variant(3, 5, "7.0")]),
            model(2, "Tenis", variants=[variant(4, 2, "2.5")]),
        ],
        stock_levels=[stock(1, 1, 0), stock(2, 2, 3), stock(3, 3, 9), stock(4, 4, 1)],
        branches=[branch(1, "Centro")],
    )
    rows = [(r.model, r.size, r.quantity) for r in lookups.search_stock(db, "botin", "", "2").collect()]
    assert rows == [("Botín Roma", D("2.5"), 0), ("Botín Roma", D("12.0"), 3)]
    assert lookups.search_stock(db, None, "", "").collect() == []
    assert len(lookups.search_stock(db, "b_t%n", "", "").collect()) == 3


def test_address_line_parts(spark):
    db = db_of(
        spark,
        municipalities=[municipality("09002", "Benito Juárez", "09", "Ciudad de México")],
        shoppers=[
            shopper(1, addr=address("09002", "Francisco Villa", "15", "7", "Crédito Constructor", "03940")),
            shopper(2, addr=address("09002", int_no="")),
            shopper(3, addr=address("09002", int_no=None)),
            shopper(4, addr=address("99999")),
            shopper(5, addr=None),
        ],
    )
    got = {r.shopper_id: r.address for r in lookups.customer_address(db).collect()}
    assert got[1] == "Francisco Villa 15 Int.7, Crédito Constructor, CP 03940, Benito Juárez, Ciudad de México"
    assert got[2] == got[3] == "Calle Sol 15, Centro, CP 27216, Benito Juárez, Ciudad de México"
    assert got[4] is None and got[5] is None
    ids = spark.createDataFrame([(1,), (77,)], "shopper_id long")
    assert {r.shopper_id: r.address for r in lookups.customer_address(db, ids).collect()}[77] is None


def test_sales_view_covers_unsold_skus(spark):
    db = db_of(
        spark,
        models=[model(1, "A", variants=[variant(1), variant(2)])],
        tickets=[ticket(1, 1, 5, dt.date(2025, 1, 1)), ticket(2, 1, 5, dt.date(2025, 3, 1))],
        ticket_lines=[line(1, 1, 2), line(2, 1, 1), line(2, 1, 1), line(2, 1, 3), line(99, 1, 1)],
    )
    rows = {r.sku_id: r for r in lookups.product_sales_stats(db).collect()}
    assert (rows[1].units, rows[1].tickets, rows[1].units_per_ticket) == (7, 3, 2.3333)
    assert (rows[1].first_sale, rows[1].last_sale) == (dt.date(2025, 1, 1), dt.date(2025, 3, 1))
    assert (rows[2].units, rows[2].tickets, rows[2].units_per_ticket, rows[2].first_sale) == (0, 0, 0.0, None)
    assert spark.table(lookups.PRODUCT_SALES_VIEW).count() == 2
    assert [r.sku_id for r in lookups.best_selling_products(db, k=1).collect()] == [1]


def test_sql_over_registered_views_agrees_with_the_view(spark):
    db = db_of(
        spark,
        models=[model(1, "A", variants=[variant(1), variant(2)])],
        tickets=[ticket(1, 1, 5), ticket(1, 1, 5)],
        ticket_lines=[line(1, 1, 2), line(1, 1, 2), line(1, 2, 1)],
    )
    views = db.register_views(prefix="t_")
    assert "t_skus" in views and "t_ticket_lines" in views
    by_sql = {
        r.sku_id: r.units
        for r in spark.sql(
            "SELECT k.sku_id, COALESCE(SUM(l.qty), 0) AS units FROM t_skus k "
            "LEFT JOIN t_ticket_lines l ON l.sku_id = k.sku_id GROUP BY k.sku_id"
        ).collect()
    }
    lookups.product_sales_stats(db)
    by_view = {r.sku_id: r.units for r in spark.table(lookups.PRODUCT_SALES_VIEW).collect()}
    assert by_sql == by_view == {1: 2, 2: 1}


def test_sql_statements_call_the_search_and_the_address(spark):
    db = db_of(
        spark,
        municipalities=[municipality("09002")],
        branches=[branch(1)],
        shoppers=[shopper(1), shopper(2, addr=None)],
        models=[model(1, "Botín Škoda", variants=[variant(11, size="12.5")]), model(2, r"t\i 100%", variants=[variant(21, size="7.0")])],
        stock_levels=[stock(1, 11, 5), stock(2, 21, 0)],
    )
    lookups.register_routines(db)
    for terms in [("botin", "", "2"), ("ŠKODA", "negro", ""), ("t\\i", "", ""), ("t_i", "", "7"), ("b%a", "", ""), ("x", "", ""), (None, "", "")]:
        found = spark.sql("SELECT * FROM find_stock(:model, :colour, :size)", dict(zip(("model", "colour", "size"), terms)))
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, lookups.search_stock(db, *terms).collect())), terms
    expected = {r.shopper_id: r.address for r in lookups.customer_address(db).collect()} | {3: None}
    found = spark.sql("SELECT id, postal_address(id) AS address FROM VALUES (1L), (2L), (3L) AS asked(id)")
    assert {r.id: r.address for r in found.collect()} == expected and expected[1]
