"""DataFrame transformations: each takes DataFrames and returns a DataFrame.

A parameter named ``sales`` has one row per series and date, with non-null ``units_sold``;
``daily.clean_sales`` builds such a table from a store feed. The row count of a series is therefore bounded
by the number of days, which is why windows and arrays are keyed by series and never at a coarser grain.
"""
