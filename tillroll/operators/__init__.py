"""Reusable DataFrame transformations.

Unless documented otherwise, ``orders`` is a DataFrame with no nulls and the schema
``order_id bigint, user_id bigint, price decimal(18,2), order_date date``. Every row counts as an order,
including duplicate rows and rows with duplicate ids.
"""
