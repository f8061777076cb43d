"""Preparation of text corpora for language-model training.

Each module holds one operator: a plain ``DataFrame -> DataFrame`` function with
its own parameters, and beside it a query function ``(spark, data_dir)`` that
runs the operator over the stored tables and returns a digest per row.
"""
