"""Batch jobs that write tables.

Each entry point takes ``(spark, data_dir, output_dir)``, logs what it wrote, and returns its main
table as read back from storage. If ``output_dir`` is omitted, the job does a trial run that writes
to a scratch directory.
"""
