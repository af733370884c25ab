"""Care-pathway and treatment-capacity analytics on Spark.

The package turns the daily report extracts of an oncology and radiotherapy
service into staging states, intermediate models and reporting facts, all as
lazy DataFrames:

* ``functions`` - column expressions (null tokens, key cleaning, day counts).
* ``sources``   - table, CSV and workbook readers and newest-report pickers.
* ``operators`` - reusable relational steps: keyed dedup, merges, temporal joins.
* ``plans``     - the feed loads, the models and facts, and the daily refresh.
* ``streaming`` - the same loads run as Structured Streaming queries.
"""

__version__ = "0.1.0"
