"""End-to-end jobs.

Each job takes a SparkSession and the folder holding the input tables
(``web_events``, ``revenue_by_date``, ``weekly_revenue`` as Parquet) and
returns a DataFrame.  Jobs that store tables write them under the
session's checkpoint folder (see ``clickweave.sources.store``).
"""
