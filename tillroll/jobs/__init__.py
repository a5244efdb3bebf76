"""Jobs that publish tables and exports.

Each job takes ``(spark, data_dir, output_dir=None)`` and returns its main result. If ``output_dir`` is omitted, it
writes to a new directory under ``spark.checkpoint.dir``. All jobs can be rerun with the same output directory.
"""
