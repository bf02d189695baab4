"""Structured Streaming jobs that incrementally update stored tables.

Store reports can arrive months late and contain duplicates, and results must not depend on arrival time. A
watermark would drop late rows, and without one Spark's state store would have to retain every key indefinitely. These
jobs therefore keep their state in the Parquet tables that they maintain, with one version per micro-batch.
"""
