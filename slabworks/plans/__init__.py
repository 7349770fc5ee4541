"""Batch jobs that turn saved pages into loaded tables. Each is safe to rerun after any failure."""
