"""Statistics kept from changes, differences between versions, and best sellers from a stream."""

import datetime as dt
import os

from builders import D, db_of, line, seller, ticket

from huarache.plans import sales_stats, ticket_values, version_changes
from huarache.schema import SCHEMAS
from huarache.sources.snapshot import SnapshotStore, new_version
from huarache.streaming import top_sellers

DAY = lambda n: dt.date(2025, 6, n)


def test_first_and_last_sales_survive_withdrawals(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    lines = db_of(spark, ticket_lines=[line(1, 10, 2), line(2, 10, 3), line(3, 10, 4), line(3, 10, -1), line(4, 11, 1), line(9, 12, 1)]).ticket_lines
    changes = lambda *rows: spark.createDataFrame([(t, DAY(t), sign) for t, sign in rows], "ticket_id long, sale_date date, sign int")
    stats = lambda: {r.sku_id: tuple(r)[1:] for r in sales_stats.sales_stats(store).collect()}
    for _ in range(2):  # the second time changes nothing
        sales_stats.apply_ticket_changes(store, 0, changes((1, 1), (2, 1), (3, 1), (4, 1)), lines)
    assert stats() == {10: (8, 3, DAY(1), DAY(3)), 11: (1, 1, DAY(4), DAY(4))}
    sales_stats.apply_ticket_changes(store, 1, changes((1, -1), (4, -1), (5, 1), (5, -1)), lines)
    assert stats() == {10: (6, 2, DAY(2), DAY(3))}
    assert sorted(tuple(r) for r in sales_stats.changed_stats(store, 1).collect()) == [(10, 8, 6, 2, DAY(2), DAY(3)), (11, 1, 0, 0, None, None)]
    sales_stats.compact_stats(store, 2)
    assert stats() == {10: (6, 2, DAY(2), DAY(3))}
    sales_stats.apply_ticket_changes(store, 3, changes((3, -1)), lines)
    assert stats() == {10: (3, 1, DAY(2), DAY(2))}


def test_only_ranges_of_keys_that_differ_are_read(spark, tmp_path):
    rows = [(i, None if i % 7 == 0 else i, "x") for i in range(500)]
    table = lambda rows: spark.createDataFrame(rows, "k long, n long, text string")
    stores = [SnapshotStore(spark, str(tmp_path / name)) for name in ("old", "new", "same")]
    changed = [(i, {7: 0, 8: None}.get(i, n), "y" if i == 8 else t) for i, n, t in rows if i != 9] + [(1000, 1, None)]
    for store, version in zip(stores, (rows, changed, rows[::-1])):
        version_changes.publish_comparable(store, "t", table(version).repartition(3), "k", new_version())
    old, new, same = stores
    found = {r.k: (r.change, r.changed_columns) for r in version_changes.table_changes(old, new, "t", "k").collect()}
    assert found == {7: ("updated", ["n"]), 8: ("updated", ["n", "text"]), 9: ("deleted", []), 1000: ("inserted", [])}
    assert 1 <= len(version_changes.changed_ranges(old, new, "t")) <= 4
    assert version_changes.changed_ranges(old, same, "t") == [] and version_changes.table_changes(old, same, "t", "k").isEmpty()


def test_ranks_of_merged_summaries(spark, tmp_path):
    totals = [((i * 7919) % 10_007) / 4 for i in range(6000)]
    days = [ticket(i, 1, t, dt.date(2025, 6, 1 + i % 30)) for i, t in enumerate(totals)]
    db = db_of(spark, sellers=[seller(1)], tickets=[*days, days[0], ticket(9999, 1, None), ticket(9998, 1, 5, seller_id=8)])
    (row,) = ticket_values.ticket_value_bands(db, SnapshotStore(spark, str(tmp_path))).collect()
    totals = [float(D(str(t)).quantize(D("0.01"))) for t in totals]
    assert row.tickets == len(totals)
    for share in ticket_values.SHARES:
        value = row[f"p{share * 100:.0f}"]
        assert sum(t <= value for t in totals) / len(totals) >= share - 0.01
        assert sum(t < value for t in totals) / len(totals) <= share + 0.01


def test_best_sellers_are_published_again_for_late_tickets(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    at = lambda month, day: dt.datetime(2025, month, day)

    def arrive(*rows):
        tickets = [(i, sold, "10:00:00", None if total is None else D(total), 1, who, loaded) for i, sold, total, who, loaded in rows]
        spark.createDataFrame(tickets, SCHEMAS["tickets"]).coalesce(1).write.mode("append").parquet(source)
        return sorted(tuple(r) for r in top_sellers.run_top_sellers(spark, source, work).collect())

    june, july = dt.date(2025, 6, 1), dt.date(2025, 7, 1)
    first = arrive((1, DAY(3), "10.00", 1, at(6, 3)), (2, DAY(4), "10.00", 2, at(6, 4)), (1, DAY(3), "10.00", 1, at(6, 3)), (3, july, None, 3, at(7, 9)))
    assert first == [(june, stage, who, D("10.00")) for stage in ("closed", "final") for who in (1, 2)]
    # A restart with a repeat, and a ticket too late for the closed month.
    second = arrive((2, DAY(4), "10.00", 2, at(6, 4)), (4, DAY(30), "5.00", 2, at(7, 20)))
    assert second == [(june, "closed", 1, D("10.00")), (june, "closed", 2, D("10.00")), (june, "final", 2, D("15.00"))]
    log = SnapshotStore(spark, os.path.join(work, "store")).log(top_sellers.PUBLISHED, top_sellers.PUBLISHED_SCHEMA).collect()
    assert sorted((r.stage, r.sellers, r.as_of) for r in log) == [("closed", [1, 2], at(7, 9)), ("final", [1, 2], at(7, 9)), ("final", [2], at(7, 20))]
