"""Classify radar detections as vessels or sea clutter with Apache Spark."""
