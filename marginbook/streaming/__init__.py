"""Structured Streaming jobs that incrementally update tables as lines, prices, pools and revisions arrive.

Each job provides a function that takes any streaming DataFrame and returns an unstarted writer, plus a
`stream_...` entry point that replays a stored table through it. Late data is never dropped, so no job uses a
watermark, and results are independent of arrival order and micro-batch boundaries.
"""
