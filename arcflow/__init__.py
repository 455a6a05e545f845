"""arcflow: follower-graph analytics as Spark DataFrame jobs.

The package turns follow logs and their text exports into follower counts,
degree tables, two-hop path listings and counts, directed triangle counts,
PageRank (exact and deferred dangling-mass variants) and a decision-tree
classifier for answer quality.  Every operator takes and returns
``pyspark.sql.DataFrame`` objects and is expressed with the DataFrame API so
that Catalyst plans it and Tungsten runs it.

Layout:

* ``arcflow.sources``   readers: parquet tables, raw text lines and their parsers
* ``arcflow.sinks``     text writers: ``id<TAB>count``, ``(id,count)``, CSV, rank state
* ``arcflow.functions`` reusable column expressions
* ``arcflow.operators`` graph, path, triangle, PageRank and classifier operators
* ``arcflow.streaming`` Structured Streaming versions of the counting jobs
* ``arcflow.plans``     named end-to-end jobs of ``(spark, data_dir)``
"""

__version__ = "0.1.0"
