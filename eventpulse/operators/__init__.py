"""Operators for ordered, per-key processing of skewed data.

A window partitioned by user or service sends all rows for a key to one task. These operators can
split a key into blocks, usually by time, so only one or two rows per block go to a single task.
:func:`eventpulse.operators.skew.apply_with_skew_split` limits that overhead to hot keys.
"""
