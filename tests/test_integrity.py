"""Integrity checks and cascades on hand-made rows with injected faults."""

from builders import (
    address,
    branch,
    census_row,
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

from huarache.plans import integrity
from huarache.sources.snapshot import SnapshotStore


def test_unique_ci_ai_folds_case_and_accents(spark):
    db = db_of(
        spark,
        shoppers=[
            shopper(1, email="peña@x.mx"),
            shopper(2, email="PENA@x.mx"),
            shopper(3, email="Pena @x.mx"),
            shopper(4, email=None),
            shopper(5, email=None),
            shopper(5, email=None),
        ],
        models=[model(1, "Botín"), model(2, "botin"), model(3, "Bota")],
        municipalities=[municipality("09002", "Benito Juárez", "09"), municipality("09003", "BENITO JUAREZ", "09")],
    )
    rows = {(r.table_name, r.folded_value): r.ids for r in integrity.check_unique_ci_ai(db).collect()}
    assert rows == {("shoppers", "pena@x.mx"): 2, ("models", "botin"): 2, ("municipalities", "09|benito juarez"): 2}


def test_primary_keys_report_repeats_and_null_keys(spark):
    db = db_of(
        spark,
        tickets=[ticket(1, 1, 5), ticket(1, 1, 5), ticket(None, 1, 5)],
        ticket_lines=[line(1, 2, 1), line(1, 2, 3), line(None, 2, 1)],
        models=[model(1, "A", variants=[variant(7)]), model(2, "B", variants=[variant(7)])],
    )
    rows = {(r.table_name, r.key_value): r.rows for r in integrity.check_primary_keys(db).collect()}
    assert rows == {
        ("tickets", "1"): 2,
        ("tickets", None): 1,
        ("ticket_lines", "1|2"): 2,
        ("ticket_lines", None): 1,
        ("models.variants", "7"): 2,
    }


def test_foreign_keys_find_orphans(spark):
    db = db_of(
        spark,
        municipalities=[municipality("09002")],
        shoppers=[shopper(1), shopper(2, mun_code="99999")],
        sellers=[seller(1, branch_id=1)],
        branches=[branch(1)],
        tickets=[ticket(1, 1, 5), ticket(2, 42, 5), ticket(2, 42, 5)],
        stock_levels=[stock(1, 1, 1)],
        models=[model(1, "A", variants=[variant(1)])],
        purchase_orders=[order(1, "Pendiente", [item(1, 1), item(77, 1), item(77, 2)], provider_id=5)],
        population_counts=[census_row(1, "09002", 2010, "Edad,Hombres,Mujeres", 0, 1, 1)],
    )
    rows = {(r.child, r.value): r.rows for r in integrity.check_foreign_keys(db).collect()}
    assert rows == {
        ("tickets.shopper_id", "42"): 1,
        ("shoppers.address.mun_code", "99999"): 1,
        ("purchase_orders.provider_id", "5"): 1,
        ("purchase_orders.lines.stock_id", "77"): 2,
    }


def test_column_domains(spark):
    long_street = "x" * 151
    db = db_of(
        spark,
        shoppers=[shopper(1, addr=address(street=long_street)), shopper(2, addr=None), shopper(3, s2=None)],
        stock_levels=[stock(1, 1, -1), stock(2, 1, 40000)],
        ticket_lines=[line(1, 1, 40000)],
        purchase_orders=[order(1, "Pendiente "), order(2, None, [item(1, -40000)])],
        models=[model(1, "M" * 41)],
    )
    rows = {(r.table_name, r.column_name, r.rule, r.row_key, r.value) for r in integrity.check_column_domains(db).collect()}
    assert rows == {
        ("shoppers", "address.street", "length", "1", long_street),
        ("shoppers", "address", "not_null", "2", None),
        ("shoppers", "surname2", "not_null", "3", None),
        ("stock_levels", "qty", "range", "1", "-1"),
        ("stock_levels", "qty", "range", "2", "40000"),
        ("ticket_lines", "qty", "range", "1", "40000"),
        ("purchase_orders", "status", "enum", "1", "Pendiente "),
        ("purchase_orders", "lines.qty", "range", "2", "-40000"),
        ("models", "name", "length", "1", "M" * 41),
    }


def _branch_db(spark, with_order):
    return db_of(
        spark,
        branches=[branch(1), branch(2)],
        sellers=[seller(1, 1), seller(2, 2)],
        tickets=[ticket(1, 1, 5, seller_id=1), ticket(2, 1, 5, seller_id=2), ticket(2, 1, 5, seller_id=2)],
        ticket_lines=[line(1, 1, 1), line(2, 1, 1), line(2, 2, 1)],
        stock_levels=[stock(1, 1, 1, branch_id=1), stock(2, 1, 1, branch_id=2)],
        purchase_orders=[order(1, "Pendiente", [item(2, 1), item(2, 4)])] if with_order else [],
        providers=[provider(1)],
    )


def test_delete_cascade_counts_and_no_orphans(spark, tmp_path):
    db = _branch_db(spark, with_order=False)
    store = SnapshotStore(spark, str(tmp_path / "store"))
    rows = {r.table_name: (r.deleted, r.remaining) for r in integrity.delete_cascade(db, store, 2).collect()}
    assert rows == {"sellers": (1, 1), "tickets": (1, 1), "ticket_lines": (2, 1)}
    kept_tickets = {r.ticket_id for r in store.snapshot("tickets").collect()}
    assert {r.ticket_id for r in store.snapshot("ticket_lines").collect()} <= kept_tickets


def test_delete_branch_is_blocked_by_order_items(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    blockers = integrity.delete_branch(_branch_db(spark, with_order=True), store, 2).collect()
    assert [(r.po_id, r.stock_id, r.items) for r in blockers] == [(1, 2, 2)]
    assert store.versions() == []
    assert integrity.delete_branch(_branch_db(spark, with_order=False), store, 2).collect() == []
    assert len(store.versions()) == 1
    assert {r.branch_id for r in store.snapshot("branches").collect()} == {1}


def test_update_key_cascade_moves_every_reference(spark, tmp_path):
    db = db_of(
        spark,
        municipalities=[municipality("09010"), municipality("09002")],
        shoppers=[shopper(1, mun_code="09010"), shopper(1, mun_code="09010"), shopper(2), shopper(3, addr=None)],
        branches=[branch(1, mun_code="09010")],
        population_counts=[census_row(1, "09010", 2010, "Edad,Hombres,Mujeres", 0, 1, 1)],
    )
    store = SnapshotStore(spark, str(tmp_path / "store"))
    rows = {r.table_name: r.rows_changed for r in integrity.update_key_cascade(db, store, {"09010": "09099"}).collect()}
    assert rows == {"municipalities": 1, "shoppers": 1, "branches": 1, "sellers": 0, "providers": 0, "population_counts": 1}
    codes = {r.address.mun_code if r.address else None for r in store.snapshot("shoppers").collect()}
    assert codes == {"09099", "09002", None}
    assert {r.mun_code for r in store.snapshot("municipalities").collect()} == {"09099", "09002"}


def test_surrogate_keys_are_consecutive_in_order(spark):
    lines = [line(t, s, q) for t in (5, 1, 3) for s in (2, 1) for q in (1, 2)] + [line(1, 1, 1)]
    db = db_of(spark, ticket_lines=lines)
    rows = integrity.assign_surrogate_keys(db, start=7).orderBy("line_id").collect()
    keys = [(r.ticket_id, r.sku_id, r.qty) for r in rows]
    assert keys == sorted(keys)
    assert [r.line_id for r in rows] == list(range(7, 7 + 12))
