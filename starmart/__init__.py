"""starmart: a Spark-native sales warehouse.

Loads CRM and ERP extracts into typed bronze tables, cleans them into silver,
joins them into a star schema (customer and product dimensions and a sales
fact) and reports on data quality before and after cleaning. Every step is a
DataFrame operator built from Spark's own expressions, so Catalyst plans it and
it runs unchanged from a laptop to a large cluster.

Subpackages:

* ``functions``  column expressions (code decoders, key alignment, date and
  amount repair)
* ``operators``  DataFrame-to-DataFrame building blocks (deduplication,
  validity ranges, dense numbering, size-checked lookups, profiles, sketches)
* ``sources``    CSV ingestion with quarantine, snapshot storage of layers
* ``plans``      the warehouse itself: silver and gold builds, quality
  checks, reports, merges and the load pipelines
* ``streaming``  Structured Streaming versions of the sales loads
"""

__version__ = "0.2.0"
