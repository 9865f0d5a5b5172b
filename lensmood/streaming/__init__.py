"""Streaming jobs. Each takes a streaming DataFrame and a `Run`, and returns the started query.

No job uses a watermark: late rows are always processed, and duplicates are never counted twice.
"""
