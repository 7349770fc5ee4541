"""Models that impute the colours, stone types and prices that the rules cannot determine.

Each model is a table of counts or exact quantiles. Training uses a few aggregations, scoring uses
a join or a column expression, and results are independent of partitioning.
"""
