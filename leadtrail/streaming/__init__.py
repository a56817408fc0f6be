"""Tables maintained incrementally by Structured Streaming.

Feeds deliver rows days late and late data must never be dropped, so there are no watermarks.
State is kept in RocksDB instead of on the heap, and grows with the number of distinct keys.
"""
