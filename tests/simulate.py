"""Row-by-row simulations of the feed rules, used as brute-force checks."""

from __future__ import annotations

import pyarrow.parquet as pq

STATUSES = {s.lower(): s for s in ("Pendiente", "Confirmado", "En camino", "Recibido", "Cancelado")}


def canonical(status):
    if status is None:
        return "Pendiente"
    return STATUSES.get(status.strip().lower())


def load(folder):
    def rows(name):
        return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

    return rows("po_status_feed"), rows("purchase_orders"), rows("stock_levels")


def classify(feed, orders):
    """[(row_no, row, reason)] in row order, reason None for accepted rows."""
    order_ids = {o["po_id"] for o in orders}
    seen, highest, out = set(), {}, []
    for i, row in enumerate(feed, 1):
        key = tuple(row.values())
        if key in seen:
            reason = "repeat"
        elif row["po_id"] not in order_ids:
            reason = "unknown_order"
        elif row["status"].strip().lower() not in STATUSES:
            reason = "unknown_status"
        elif row["po_id"] in highest and row["seq"] <= highest[row["po_id"]]:
            reason = "late"
        else:
            reason = None
            highest[row["po_id"]] = row["seq"]
        seen.add(key)
        out.append((i, row, reason))
    return out


def restock(feed, orders, stock):
    """{stock_id: (qty_before, qty_after, updates)} for stock rows the accepted confirmations change."""
    distinct = {o["po_id"]: o for o in orders}
    status = {po: canonical(o["status"]) for po, o in distinct.items()}
    qty = {s["stock_id"]: s["qty"] for s in stock}
    before = dict(qty)
    updates = {}
    for _, row, reason in classify(feed, orders):
        if reason is not None:
            continue
        po, new = row["po_id"], canonical(row["status"])
        if status[po] == "Pendiente" and new == "Confirmado":
            touched = set()
            for it in distinct[po]["lines"]:
                if it["stock_id"] in qty:
                    qty[it["stock_id"]] += it["qty"]
                    touched.add(it["stock_id"])
            for sid in touched:
                updates[sid] = updates.get(sid, 0) + 1
        status[po] = new
    return {sid: (before[sid], qty[sid], updates.get(sid, 0)) for sid in qty if qty[sid] != before[sid]}
