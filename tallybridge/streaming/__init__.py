"""Streaming jobs that update their results incrementally as files arrive.

Each job stores its checkpoint and tables in ``output_dir``, and a later run on the same folder
resumes without data loss or duplicates. No watermark is set, because late records must never be
dropped. The trade-off is unbounded state: one small row per key, stored in RocksDB.
"""
