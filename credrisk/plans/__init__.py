"""Jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the parquet tables
(``transactions``, ``upload_lines``, ``score_requests``,
``labelled_customers``) and returns its result as a DataFrame.  Jobs that
write (feature tables, models, scores) write below the session's shared
checkpoint folder, in a fresh folder per run, and return what they wrote.
"""
