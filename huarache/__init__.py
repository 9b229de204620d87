"""Retail analytics for a multi-branch shoe retailer, written as Spark jobs.

The package turns the store's raw tables (shoppers, tickets, ticket lines,
stock, purchase orders, a purchase-order status feed and census sheets)
into reports, lookups, integrity checks and stock updates.  Every operator
takes DataFrames and returns DataFrames; nothing is computed on the Spark
driver.
"""
