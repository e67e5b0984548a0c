"""Structured Streaming jobs over the feed and landed workbooks."""
