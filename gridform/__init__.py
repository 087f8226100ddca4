"""gridform: podium prediction for ranked, repeated competitions on Apache Spark.

The library turns raw timing tables (calendar, qualifying, race results, laps,
an upcoming grid and a driver roster) into one row per car per race, derives
rolling driver and team form with window functions, builds time-ordered
training splits, trains and evaluates a gradient-boosted podium classifier
with MLlib, and scores upcoming races from point-in-time history.

Every operator is a function from DataFrames to a DataFrame; the jobs in
``gridform.plans`` chain them into the end-to-end flows and
``gridform.queries`` exposes each flow as a function of
``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
