"""Structured Streaming jobs.

Each job owns one directory containing its output table and checkpoint. `writer(stream)` returns a
`DataStreamWriter` that only needs a trigger and `start()`, and `read()` returns the table's current state.
Jobs have exactly-once semantics: they can be stopped and restarted at any time without data loss or duplicates.

No watermarks are used, because late-arriving games must always be counted.
"""
