"""Operators for preparing language-model training data.

Each module holds one operator: functions of DataFrames, and a job
``job(spark, root)`` that applies it to a whole table under ``root``.
Nothing else in the library needs this package.
"""
