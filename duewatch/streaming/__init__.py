"""Structured Streaming jobs.

Each job takes a session, the input data directory and a `Run`, incrementally updates its tables in a store, and
returns its result when the stream terminates. Restarting with the same `Run` resumes where the job stopped.
"""
