"""Batch jobs.

A job is a function ``(spark, data_dir)`` that reads tables from :class:`tallystar.sources.tables.Tables`
and returns its result. Jobs that write data also accept an ``output`` directory, which defaults to a new
path in the cluster's shared directory. Each job has a companion function that implements the transformation
on DataFrames, for callers with other data sources.
"""
