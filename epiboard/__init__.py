"""Epidemic case and relief-supply analytics on Spark.

The package turns raw topic logs (case reports and supply movements), crawled
snapshot pages and province history documents into the result tables of an
epidemic dashboard, and answers the dashboard's queries as DataFrame functions.
Every operator is a pure function from DataFrames to a DataFrame so that the
same code serves batch jobs and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
