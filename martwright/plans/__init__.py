"""Batch jobs, with one package per subject area.

A job is a function that takes a Spark session and a source (see ``martwright.sources.tables``) and
returns a DataFrame. Jobs that build tables also take an ``output`` directory, which defaults to a
new directory under ``spark.checkpoint.dir``. ``martwright.jobs`` publishes the results of all
other jobs as sorted text reports or tables.

A job may have an accompanying ``.sql`` file of the same name. This is a reference implementation
in plain DuckDB SQL, not designed for scale, against which the tests check the job's result.
"""
