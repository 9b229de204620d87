"""Shoppers with one e-mail address become one; ids move with all that names them."""

from builders import branch, db_of, event, frames, item, line, model, order, provider, seller, shopper, stock, ticket, variant

from huarache.plans import key_changes, merging
from huarache.sources.snapshot import SnapshotStore
from huarache.sources.tables import RetailTables


def test_shoppers_with_one_address_are_merged_once(spark, tmp_path):
    # The addresses are made up for the test.
    emails = {1: "josé@x.mx", 2: "JOSE@X.MX", 3: " jose@x.mx", 4: " ", 5: " ", 6: "Jose@x.mx", 7: "eva@x.mx"}
    tables = frames(
        spark,
        shoppers=[shopper(i, email=e) for i, e in emails.items()] + [shopper(2, email=emails[2])],
        tickets=[ticket(10, 2, 5), ticket(10, 2, 5), ticket(11, 2, 6), ticket(12, 1, 7), ticket(13, 99, 8), ticket(14, None, 9)],
    )
    store = SnapshotStore(spark, str(tmp_path / "first"))
    found = merging.merge_duplicate_shoppers(RetailTables.from_frames(spark, tables), store).collect()
    assert sorted(map(tuple, found)) == [(2, 1, 2), (6, 1, 0)]
    tickets, shoppers = store.snapshot("tickets"), store.snapshot("shoppers")
    assert {r.ticket_id: r.shopper_id for r in tickets.collect()} == {10: 1, 11: 1, 12: 1, 13: 99, 14: None}
    assert sorted(r.shopper_id for r in shoppers.collect()) == [1, 3, 4, 5, 7]

    merged = RetailTables.from_frames(spark, {"shoppers": shoppers, "tickets": tickets})
    assert merging.merge_duplicate_shoppers(merged, SnapshotStore(spark, str(tmp_path / "second"))).count() == 0


def test_ids_move_with_all_that_names_them(spark, tmp_path):
    db = db_of(
        spark,
        branches=[branch(1)],
        providers=[provider(1)],
        sellers=[seller(1, 1), seller(2, 5)],
        models=[model(1, "A", variants=[variant(11)], brand_id=3), model(2, "B")],
        stock_levels=[stock(1, 11, 5, 1)],
        shoppers=[shopper(1)],
        tickets=[ticket(1, 1, 5, seller_id=1), ticket(1, 1, 5, seller_id=1), ticket(2, None, 5, seller_id=8)],
        ticket_lines=[line(1, 11, 1), line(9, 12, 1)],
        purchase_orders=[order(1, None, [item(1, 2), item(7, 2), item(1, 3)]), order(2, None, [], provider_id=4)],
        po_status_feed=[event(1, 1, "Recibido"), event(6, 2, "Recibido")],
        stock_log=[],
        stock_snapshots=[(1, None, 1, 5)],
    )
    store, up = SnapshotStore(spark, str(tmp_path)), merging.SHIFT
    counts = {r.child: (r.carried, r.kept) for r in merging.rekey_for_merger(db, store).collect()}
    assert counts == {
        "sellers.branch_id": (1, 1),
        "stock_levels.branch_id": (1, 0),
        "stock_levels.sku_id": (1, 0),
        "tickets.shopper_id": (1, 1),
        "tickets.seller_id": (1, 1),
        "ticket_lines.ticket_id": (1, 1),
        "ticket_lines.sku_id": (1, 1),
        "purchase_orders.provider_id": (1, 1),
        "purchase_orders.lines.stock_id": (2, 1),
        "po_status_feed.po_id": (1, 1),
        "stock_log.record_id": (0, 0),
        "stock_snapshots.stock_id": (1, 0),
    }
    rows = lambda name, *columns: sorted(map(tuple, store.snapshot(name).select(*columns).collect()), key=repr)
    assert rows("models", "model_id", "brand_id", "variants.sku_id") == [(up + 1, up + 3, [up + 11]), (up + 2, up + 1, [])]
    assert rows("ticket_lines", "ticket_id", "sku_id", "qty") == [(up + 1, up + 11, 1), (9, 12, 1)]
    assert rows("purchase_orders", "po_id", "provider_id", "lines.stock_id") == [(up + 1, up + 1, [up + 1, 7, up + 1]), (up + 2, 4, [])]
    assert store.snapshot("tickets").columns == db.tickets.columns


def test_large_values_that_name_no_row_stay(spark, tmp_path):
    db = db_of(spark, sellers=[seller(1, 9 * 10**14)], stock_log=[], stock_snapshots=[])
    store = SnapshotStore(spark, str(tmp_path))
    counts = {r.child: (r.carried, r.kept) for r in merging.rekey_for_merger(db, store).collect()}
    assert counts["sellers.branch_id"] == (0, 1)
    assert store.snapshot("sellers").first().branch_id == 9 * 10**14


def test_new_ids_reach_all_that_names_the_rows(spark, tmp_path):
    db = db_of(
        spark,
        branches=[branch(1), branch(2)], sellers=[seller(1, 1), seller(2, 1), seller(3, 2)], providers=[provider(1)], models=[],
        stock_levels=[stock(1, 11, 5, 1), stock(2, 11, 5, 2)],
        shoppers=[shopper(1), shopper(2)],
        tickets=[ticket(1, 1, 5, seller_id=1), ticket(1, 1, 5, seller_id=1), ticket(2, None, 5, seller_id=1)],
        ticket_lines=[line(1, 11, 1), line(1, 11, 1), line(1, 12, 1)],
        purchase_orders=[order(1, None, [item(1, 2), item(2, 2), item(1, 3)]), order(2, None, [])],
        po_status_feed=[event(1, 1, "Recibido")], stock_log=[], stock_snapshots=[(1, None, 1, 5)],
    )
    asked = [
        ("branches", 1, 7), ("sellers", 1, 2), ("sellers", 2, 9), ("sellers", 3, 9), ("sellers", 8, 9), ("stock_levels", 1, 50), ("tickets", 1, 70),
        ("shoppers", 1, 80), ("shoppers", 2, 90), ("purchase_orders", 1, 10), ("sellers", None, 5), ("colours", 1, 2),
    ]
    store = SnapshotStore(spark, str(tmp_path))
    found = key_changes.change_keys(db, store, spark.createDataFrame(asked, "table_name string, old_id long, new_id long"))
    assert {(r.table_name, r.old_id): (r.result, r.carried) for r in found.collect()} == {
        ("branches", 1): ("changed", 3), ("sellers", 1): ("taken", 0), ("sellers", 2): ("changed", 0), ("sellers", 3): ("taken", 0), ("sellers", 8): ("unknown", 0),
        ("stock_levels", 1): ("changed", 2), ("tickets", 1): ("changed", 2), ("shoppers", 1): ("blocked", 0), ("shoppers", 2): ("changed", 0),
        ("purchase_orders", 1): ("changed", 1), ("sellers", None): ("unknown", 0), ("colours", 1): ("unknown", 0),
    }
    rows = lambda name, *columns: sorted(map(tuple, store.snapshot(name).select(*columns).collect()), key=repr)
    assert rows("sellers", "seller_id", "branch_id") == [(1, 7), (3, 2), (9, 7)]
    assert rows("stock_levels", "stock_id", "branch_id") == [(2, 2), (50, 7)]
    assert rows("purchase_orders", "po_id", "lines.stock_id") == [(10, [50, 2, 50]), (2, [])]
    assert rows("ticket_lines", "ticket_id", "sku_id") == [(70, 11), (70, 12)]
    assert rows("po_status_feed", "po_id") == [(10,)] and rows("stock_snapshots", "stock_id") == [(50,)]
    assert store.tables() == {"branches", "sellers", "stock_levels", "purchase_orders", "tickets", "ticket_lines", "shoppers", "po_status_feed", "stock_log", "stock_snapshots"}
