"""Queries and jobs over the arrivals warehouse, each a function of (spark, folder)."""
