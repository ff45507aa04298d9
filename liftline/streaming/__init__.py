"""Structured Streaming jobs that incrementally update stored tables.

Events can arrive weeks late and none may be dropped, so no job sets a watermark. The resulting
unbounded state does not belong in executor memory: jobs with a row per event, visit or visitor
use their own output table as the state store and read only the state that a micro-batch affects.
"""
