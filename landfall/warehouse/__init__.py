"""Warehouse tables: declared contracts, and loads that enforce them."""

from landfall.warehouse.contracts import CONTRACTS, DIMENSIONS, TableContract

__all__ = ["CONTRACTS", "DIMENSIONS", "TableContract"]
