"""Backfill, repair, compaction and replay jobs for the stored tables. Each is safe to rerun."""
