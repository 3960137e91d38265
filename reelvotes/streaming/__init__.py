"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a writer with its sink and checkpoint configured. The caller
sets the trigger and passes the writer to ``sinks.start_stream``. No job sets a watermark, so votes are never
dropped for arriving late.
"""
