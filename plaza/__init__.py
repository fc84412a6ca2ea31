"""plaza: friend-graph, business-review and post-feed analytics on Apache Spark.

Every job is a plain function from DataFrames (or a folder of tables) to a
DataFrame, so Catalyst sees one declarative plan per job. Subpackages:

- ``sources``: typed readers, quarantines and text/CSV writers for the tables.
- ``functions``: column expressions (tokens, sentences, polarity, places).
- ``operators``: reusable DataFrame operators (graph, ranking, iterations).
- ``plans``: the end-to-end jobs, one function per report.
- ``streaming``: Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
