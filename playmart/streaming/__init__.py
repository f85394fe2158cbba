"""Structured Streaming jobs that keep warehouse tables up to date.

Records can arrive weeks late and be redelivered at any time, so no job sets a watermark or drops late data.
Spark retries the last micro-batch after a failure, so every job writes idempotently.
"""
