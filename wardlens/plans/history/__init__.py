"""Hospital and readmission history, built from the publisher's release feeds.

The feeds contain redeliveries, corrections and late-arriving records. Every job first deduplicates
them to one record per key, so a window partitioned by hospital has at most one row per release or
year, however many records that hospital submits.
"""
