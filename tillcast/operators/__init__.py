"""DataFrame transformations for reports, daily series, features and models.

Most transformations take ``keys``, the columns that identify a series: empty for the whole shop, or
``["product"]`` for one series per product. Order lines are only ever aggregated. Window functions and
model fitting run on the daily totals, where a series has at most one row per calendar day regardless
of sales volume.
"""
