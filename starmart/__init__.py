"""starmart: build and query star-schema warehouses with Spark DataFrames.

The worked model is a municipal revenue and foreign-trade warehouse: raw
lookup lists and feeds become six dimensions and three facts, which audits
and OLAP reports (roll-up, slice and dice, pivot, top-k, drill-across) then
query.  See the README for a tour.
"""

__version__ = "0.1.0"
