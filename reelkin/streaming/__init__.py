"""Structured Streaming jobs.

Each job takes streaming DataFrames and a ``Store``, and returns the started query. By default a query
processes the available data and stops; a trigger interval such as ``"1 minute"`` keeps it running. Its
checkpoint is kept in the store, so a restart resumes without losing or duplicating rows. The checkpoint
and the tables must stay in sync: to start from scratch, use a new store.
"""
