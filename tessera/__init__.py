"""tessera: a PySpark sales warehouse.

Turns a flat PC-sales extract into a star schema (four entity dimensions, a
calendar and a sales fact), profiles and validates each layer, loads later
daily CSV deliveries incrementally or as a stream, and answers the revenue,
trend, product and shipping reports. All work is DataFrame/SQL on Spark.
"""

__version__ = "0.1.0"
