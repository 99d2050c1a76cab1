"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a checkpoint location, and returns the started query. By default the query
processes all available data and stops; given a trigger interval such as ``every="30 seconds"``, it keeps running.
Restarting from the same checkpoint resumes without data loss or duplicates.
"""
