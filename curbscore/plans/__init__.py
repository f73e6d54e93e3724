"""Batch jobs.

Each job is a function ``job(spark, source, ...)`` that returns a DataFrame. ``source`` locates
the raw inputs (see ``sources.inputs``). A job that writes results also takes ``output``: a
directory, an ``Outputs``, or by default a new directory under ``spark.checkpoint.dir``.

The ``.sql`` file next to each job is an independent reference implementation used by the tests.
"""
