"""Structured Streaming jobs that consume the event feed.

Each job is a `StreamJob` with `start(stream)` and `read()`. Its checkpoint and tables share one root
directory, so a new instance with the same root resumes exactly where the previous one stopped.

No job sets a watermark: device clocks can be years off and late events must still be processed, so a
watermark would silently drop rows. State is kept in RocksDB or in persisted tables, not on the heap.
"""
