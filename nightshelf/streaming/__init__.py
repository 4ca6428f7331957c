"""Structured Streaming jobs that keep stored tables up to date.

Rows can be duplicated or arrive days late, and late rows must still be processed. A watermark would
drop them, and without one operator state would grow unbounded. Spark's state store is therefore
used only where the catalog size bounds the state; other jobs look up state in partitioned tables.
"""
