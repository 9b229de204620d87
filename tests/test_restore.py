"""The restore job: repeats dropped, broken references quarantined, counts add up."""

from builders import db_of, event, item, line, model, order, seller, shopper, stock, ticket, variant

from huarache import jobs
from huarache.plans import reports, restore
from huarache.sources.snapshot import SnapshotStore


def test_restore_counts_and_quarantine(spark, tmp_path):
    db = db_of(
        spark,
        shoppers=[shopper(1), shopper(1)],
        sellers=[seller(1)],
        models=[model(1, "A", variants=[variant(1)])],
        stock_levels=[stock(1, 1, 1)],
        tickets=[ticket(1, 1, 5), ticket(2, 9, 5), ticket(2, 9, 5)],
        ticket_lines=[line(1, 1, 1), line(2, 1, 1), line(3, 1, 1), line(1, 8, 1)],
        purchase_orders=[order(1, None, [item(1, 1)]), order(2, "Pendiente", [item(5, 1)]), order(3, "Extraviado")],
        po_status_feed=[event(1, 1, "Confirmado"), event(7, 2, "Confirmado"), event(1, 3, "perdido")],
    )
    store = SnapshotStore(spark, str(tmp_path / "store"))
    counts = {r.table_name: tuple(r)[1:] for r in restore.restore_snapshot(db, store).collect()}
    assert counts["shoppers"] == (2, 1, 0, 1)
    assert counts["tickets"] == (3, 1, 1, 1)
    assert counts["ticket_lines"] == (4, 0, 2, 2)
    assert counts["purchase_orders"] == (3, 0, 2, 1)
    assert counts["po_status_feed"] == (3, 0, 2, 1)
    for read, repeats, quarantined, written in counts.values():
        assert read == repeats + quarantined + written
    reasons = {r.reason for r in store.snapshot("ticket_lines_quarantine").collect()}
    assert "reason" not in store.snapshot("ticket_lines").columns
    assert reasons == {"unknown_ticket", "unknown_sku"}
    assert store.snapshot("purchase_orders").first().status == "Pendiente"
    later = restore.restored_tables(db, store)
    assert later.tickets.count() == 1


def test_later_jobs_read_what_was_restored(spark, data_root):
    folder = f"{data_root}/sf0.001"
    written = {r.table_name: r.rows_written for r in jobs.restore_snapshot(spark, folder).collect()}
    restored = jobs.restored_tables(spark, folder)
    assert restored.tickets.count() == written["tickets"] > 0
    assert reports.above_average_customers(restored).count() > 0
