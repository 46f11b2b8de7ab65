"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Intermediate output is written to a new directory under ``spark.checkpoint.dir``. To set the output paths
or resume a stream, call the underlying job in ``tillwise.plans`` or ``tillwise.streaming`` directly.
"""
