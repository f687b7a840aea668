"""salesmart: a PySpark engine that turns raw retail sources into a checked star schema and reports on it.

The work runs in four stages, each a lazy DataFrame plan:

* ingest: read the raw sources (database tables, CSV, JSON, REST records, PDF tables)
  with declared schemas;
* clean: composable column functions and table operators remove junk rows, parse mixed
  date formats, phone numbers, card checksums, prices and weights;
* conform: cast to the published types, check widths and primary and foreign keys, and
  publish all tables together or not at all;
* report: sales, channel, store, staffing, customer and data-quality questions, answered
  as DataFrames that Catalyst plans and Spark runs across the cluster.
"""

__version__ = "0.1.0"
