"""faretrail: layered trip analytics on Spark.

Raw taxi-trip feeds are landed unchanged (bronze), deduplicated by trip key,
validated and enriched (silver), and aggregated into reporting tables (gold).
Operators are lazy DataFrame -> DataFrame functions built from Spark's own
expressions; the jobs in faretrail.plans compose them and store the layers.
"""

__version__ = "0.1.0"
