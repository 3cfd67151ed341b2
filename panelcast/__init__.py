"""panelcast: panel time-series analytics and forecasting on Spark.

Every public function takes and returns Spark DataFrames.  Column names are
arguments, so the same operators serve a handful of category series or
millions of entity x category series.
"""

__version__ = "0.1.0"
