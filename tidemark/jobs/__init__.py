"""Prebuilt jobs. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is the landing zone. Jobs that persist tables also take a ``workspace``: reuse the same
one to resume and load incrementally. If it is omitted, they start in a new directory under
``spark.checkpoint.dir``.
"""
