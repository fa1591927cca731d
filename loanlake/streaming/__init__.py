"""Streaming jobs that incrementally update the lake's tables, using the same plans as the batch jobs.

No stream uses a watermark, because a row belongs to its month however late it arrives. Each stream can be stopped
and restarted at any time: results do not depend on micro-batch boundaries, arrival order or restarts.
"""
