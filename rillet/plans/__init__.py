"""Composed jobs. Functions named after a job take ``(spark, tables_dir)`` and read the
named tables under ``tables_dir``; the ``*_job`` functions run on files and streams."""
