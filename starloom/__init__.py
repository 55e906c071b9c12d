"""starloom: ETL and dimensional analytics on Spark.

Raw JSON, CSV and log files are modelled as star schemas in partitioned
Parquet, kept current with keyed and period loads, checked for quality, and
queried with OLAP, clickstream, web-log and text analytics.  Every operator is
a function from DataFrames to DataFrames so that Catalyst plans the whole job.
"""

__version__ = "0.1.0"
