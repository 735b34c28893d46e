"""Zone-level incident analytics on Spark.

Turns raw geolocated incident extracts, zone polygons, city asset layers, landed
places-service pages and landed zone feature files into zone counts, weekly panels,
zone graphs, modelling tables, fitted models and scored streams. Every job is a
DataFrame plan; geometry is plain ``array<struct<x, y>>`` columns evaluated by
built-in column expressions, so Catalyst keeps scans pruned and joins hashed.
"""

__all__ = ["schema", "session"]
