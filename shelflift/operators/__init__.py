"""Generic DataFrame transformations.

They are designed for skewed inputs, where a single key may account for a large share of the rows.
"""
