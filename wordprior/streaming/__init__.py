"""Structured Streaming jobs. Each takes streaming DataFrames and returns the running query.

No job uses a watermark, so late rows are never dropped and late duplicates are always detected.
Results do not depend on batching, arrival order or restarts.
"""
