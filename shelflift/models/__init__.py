"""Warehouse business logic: one function per table, taking DataFrames and returning a DataFrame.

``shelflift.plans.catalog`` maps each table to the function that builds it and its upstream tables.
"""
