"""Whole jobs: from an estate's folder to written tables.

Each takes a session, the ``source`` folder or estate and an ``output`` folder, and returns its main
result. Running a job again on the same output doubles no rows.
"""
