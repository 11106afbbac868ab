"""Structured Streaming jobs.

Each ``start_*`` function starts its queries on a :class:`~eventpulse.streaming.runner.StreamRunner`,
which controls whether they run indefinitely or stop after processing the available input. Functions
taking ``(spark, data)`` do the latter for a data directory and return the output table.
"""
