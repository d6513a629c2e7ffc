"""quadra: monthly price panels and price-per-m² models on Spark.

Raw property listings (a table, JSON Lines records, or a supplied panel) are
turned into a monthly panel per neighbourhood or unit, enriched with lag and
moving-mean features, split by time and fed to two MLlib regressors whose
test predictions are blended, scored and published together with the winning
model.  Every step is a DataFrame -> DataFrame function so it composes with
``DataFrame.transform`` and runs unchanged from a laptop to a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
