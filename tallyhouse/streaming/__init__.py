"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Results do not depend on arrival order or batch size, and late data is never dropped. The jobs
therefore use no watermarks: the RocksDB state store keeps one small row per key on disk.
"""
