"""Warehouse and order-fulfilment analytics on Spark DataFrames.

The package turns the back office of a parts warehouse into Spark jobs:
fixed-width EDI order plans and receipts, serial-numbered cartons, stock
takes, packing lists and floor scans.  Every operator takes DataFrames and
returns DataFrames; the named queries in :mod:`cartonyard.queries` read the
tables under a root folder and call them.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
