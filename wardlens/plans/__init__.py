"""The batch jobs and analyses, one package per subject.

In each package, ``queries`` has the ready-made entry points that take a session and a folder of
tables. The other modules work on DataFrames and locations that the caller supplies. ``sql`` states
the same results in plain SQL, for cross-checking.
"""
