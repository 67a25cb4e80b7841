"""Structured Streaming jobs.

Messages can arrive or be redelivered days after the event, so no job sets a watermark. Every stored result equals the
batch result over the same messages, regardless of arrival order, micro-batch sizes or restarts.
"""
