"""Batch jobs grouped by domain, and the metric and alert rules shared with the streaming jobs.

Each module has two layers: DataFrame transformations that contain the logic, and jobs taking
``(spark, data)`` that read the input, apply the transformations and write any output tables.
"""
