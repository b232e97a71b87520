"""Structured Streaming jobs that incrementally update stored tables as files and feed messages arrive.

The payment processor may redeliver or delay messages indefinitely, and none may be dropped, so no job
sets a watermark. Results depend only on which messages have arrived, never on their order or batching.
"""
