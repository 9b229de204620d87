"""Small hand-made tables for the tests, built with the declared schemas.

Names, addresses and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from huarache.schema import SCHEMAS, TABLES
from huarache.sources.tables import RetailTables

D = Decimal


def address(mun_code="09002", street="Calle Sol", ext_no="15", int_no=None, neighbourhood="Centro", postcode="27216"):
    return (street, ext_no, int_no, neighbourhood, postcode, mun_code)


def municipality(mun_code, mun_name=None, state_code=None, state_name=None):
    return (mun_code, mun_name or f"Mun {mun_code}", state_code or mun_code[:2], state_name or f"Estado {mun_code[:2]}")


def branch(branch_id, name=None, mun_code="09002"):
    return (branch_id, name or f"Sucursal {branch_id}", "5500000000", address(mun_code))


def seller(seller_id, branch_id=1, first="Ana", s1="Ruiz", s2="Paz"):
    return (seller_id, first, s1, s2, dt.date(1990, 1, 1), D("1000.00"), "5500000000", f"v{seller_id}@x.mx", branch_id, address())


def provider(provider_id, name=None):
    return (provider_id, name or f"Proveedor {provider_id}", "5500000000", f"p{provider_id}@x.mx", address())


def variant(sku_id, size_id=1, size="7.0", colour_id=1, colour="Negro"):
    return (sku_id, size_id, D(size), colour_id, colour)


def model(model_id, name, price="100.00", variants=(), brand_id=1):
    return (model_id, name, "desc", D(price), None, brand_id, "Marca", list(variants))


def stock(stock_id, sku_id, qty, branch_id=1):
    return (stock_id, branch_id, sku_id, qty)


def shopper(shopper_id, first="Luis", s1="Lopez", s2="Diaz", mun_code="09002", addr="default", email=None):
    a = address(mun_code) if addr == "default" else addr
    return (shopper_id, first, s1, s2, dt.date(1980, 5, 5), "5511111111", "M", email or f"s{shopper_id}@x.mx", a)


def ticket(ticket_id, shopper_id, total, sale_date=dt.date(2025, 6, 1), seller_id=1):
    t = None if total is None else D(str(total))
    return (ticket_id, sale_date, "12:00:00", t, shopper_id, seller_id, dt.datetime(2025, 6, 2, 10, 0, 0))


def line(ticket_id, sku_id, qty, subtotal="100.00"):
    return (ticket_id, sku_id, qty, D(subtotal))


def item(stock_id, qty, unit_cost="50.00"):
    return (stock_id, qty, D(unit_cost))


def order(po_id, status, items=(), provider_id=1, order_date=dt.date(2025, 10, 1)):
    return (po_id, provider_id, order_date, status, list(items))


def event(po_id, seq, status, ts=None, actor="almacen"):
    return (po_id, seq, status, ts or dt.datetime(2025, 11, 1, 0, 0, 0) + dt.timedelta(minutes=seq), actor)


def census_row(sheet_id, mun_code, year, header, age_label, men, women):
    return (sheet_id, mun_code[:2], mun_code, year, header, age_label, men, women)


def frames(spark, **rows):
    """DataFrames for every table: the given rows, empty tables otherwise."""
    return {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in {**dict.fromkeys(TABLES), **rows}}


def db_of(spark, **rows) -> RetailTables:
    return RetailTables.from_frames(spark, frames(spark, **rows))


def db_on_disk(spark, folder, **rows) -> RetailTables:
    """Write the tables as Parquet files under ``folder`` and read them back."""
    for name, df in frames(spark, **rows).items():
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return RetailTables(spark, str(folder))
