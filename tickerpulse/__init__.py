"""tickerpulse: investor-sentiment analytics on Spark.

Posts that their authors tag bullish or bearish are ingested (in batches or as a
stream, without duplicates), turned into daily and rolling bullishness indexes,
lined up with daily price bars and forward returns, and summarised as activity
reports.  Every job is a DataFrame transformation over all symbols at once.

Layout:

* ``functions`` - column expressions (time parsing, session days, labels, index).
* ``sources``   - readers and writers for the post store, prices, lists, responses.
* ``operators`` - DataFrame -> DataFrame jobs (counts, windows, joins, gaps, ingest).
* ``plans``     - named end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming ingest and live counts.
"""

__version__ = "0.1.0"
