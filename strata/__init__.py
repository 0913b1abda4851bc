"""strata: report-ready analytics on Spark.

Turns raw feeds (quake catalogues, nested student documents, flat rosters,
incident registers, monthly ledgers, player panels, district outlines,
follower graphs and clickstreams) into clean, published report tables.

Everything is expressed with the DataFrame API so Catalyst can push filters,
prune columns and plan shuffles; Python code only runs inside Arrow-batched
pandas functions where no built-in operator can express the work.
"""

__version__ = "0.1.0"
