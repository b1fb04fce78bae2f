"""Structured Streaming versions of the rating, question and chat jobs.

Sources are Parquet tables read as append-only file streams (files are taken in arrival
order). Every query keeps its progress in a checkpoint folder, so stopping and restarting
with the same checkpoint neither loses nor repeats rows. Jobs run with an ``availableNow``
trigger (process what has arrived, then stop); the same query definitions run continuously
with a processing-time trigger.
"""
