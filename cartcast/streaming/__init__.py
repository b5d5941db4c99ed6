"""Structured Streaming jobs that update stored tables as files arrive.

No job uses a watermark, because late data must never be dropped. Results are independent of arrival order,
micro-batch boundaries and restarts.
"""
