"""The jobs and analyses, one package per subject.

In each package, ``queries`` has the named queries, which take a session and the folder of raw
tables. ``sql`` states the same results once more in plain SQL, for the tests to compare with.
"""
