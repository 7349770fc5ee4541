"""Streaming jobs that handle late, duplicate and out-of-order rows without data loss.

No watermark is set, so that late rows are never dropped, and state is stored in RocksDB. Each
micro-batch appends only its changes, under a label that makes replay after a restart idempotent.
"""
