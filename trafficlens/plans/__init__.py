"""Runnable jobs: each reads a deployment's tables from a folder and returns a DataFrame.

Every job takes ``(spark, folder)`` plus keyword parameters for its report
window or filters, reads the whole tables, and leaves execution to Spark.
"""
