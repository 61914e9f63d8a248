"""pitwall: a Spark-native lap-timing pipeline and analytics library.

Lap records flow from a timing source into a message topic, land in a bronze
layer, are typed and de-duplicated into silver laps and aggregated into gold
tables.  Every step is a DataFrame transformation, so the same code serves
batch rebuilds, streaming ingest and ad-hoc analysis on any cluster size.
"""

__all__ = ["schemas"]
