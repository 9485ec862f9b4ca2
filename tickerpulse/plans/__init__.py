"""Named end-to-end jobs.

Each job takes a Spark session and a data folder holding one Parquet dataset
per table (``messages``, ``responses``, ``prices``, ``symbol_pages``,
``user_messages``, ``watchlists``, ``user_lists``) and returns a DataFrame.
"""
