"""Structured Streaming jobs that keep tables up to date between full refreshes.

Results and corrections can arrive years late and must still be processed, so no job sets a
watermark. State grows with the number of distinct keys, so the jobs use RocksDB unless the session
configures another state store.
"""
