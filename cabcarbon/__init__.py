"""cabcarbon: CO2 analytics of taxi trips on Apache Spark.

Loads years of monthly trip records from several fleets, reconciles their
schemas, removes implausible and repeated trips, joins an emission-factor
list and reports each fleet's emissions by trip, hour, weekday, week and
month.  Every step is a lazy Spark DataFrame transformation.
"""

__version__ = "0.1.0"
