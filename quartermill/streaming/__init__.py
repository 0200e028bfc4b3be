"""Structured Streaming jobs.

Rows can be duplicated or arrive weeks late, and none may be dropped, so a watermark could never evict operator state.
The jobs therefore keep their state in warehouse tables with idempotent updates: replaying a batch changes nothing.
"""
