"""Structured Streaming jobs. None uses a watermark, so late-arriving sessions are never dropped."""
