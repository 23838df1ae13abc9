"""Structured Streaming jobs that update tables as pages and records arrive.

Each job has two functions. One takes streaming DataFrames and a warehouse, and returns a stream
writer to start with your own trigger and checkpoint location. The other, named `stream_*`, replays
a landing zone table through that writer and returns the final table.

Source records can arrive months late, so no job uses a watermark: late data is never dropped, and
the final tables are independent of batch boundaries and arrival order.
"""
