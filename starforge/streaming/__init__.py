"""Incremental loads over landed record files with Structured Streaming.

``landing`` reads landed files as a stream and runs ``foreachBatch`` functions
to completion; ``jobs`` holds the loads, each idempotent per micro-batch id.
"""
