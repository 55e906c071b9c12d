"""Jobs: the music star, clickstream, rental OLAP, bike trips, web logs, text and arrivals.

Each job module holds DataFrame builders (``build_*``) and, named after the
question they answer, jobs taking ``(spark, source_dir)`` that read the input
tables from ``source_dir`` and return the result DataFrame.
"""
