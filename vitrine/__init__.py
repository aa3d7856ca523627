"""vitrine: a Spark-native warehouse for a marketplace shop and its seller funnel.

Raw feeds land in an append-only Bronze layer with lineage, are cleansed and
validated into Silver, modelled as a star schema in Gold (type 1 and type 2
dimensions, upserted facts) and reported on. Every step is a DataFrame
transformation, so Catalyst plans the scans, joins and aggregates.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
