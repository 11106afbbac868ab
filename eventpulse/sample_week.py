"""Reference timestamps for the recorded sample week, 3 to 10 March 2025.

Recorded data has no current time, so the jobs that read it default to these timestamps. Each can
be overridden by a job parameter; the underlying DataFrame functions have no such defaults.
"""

from datetime import UTC, datetime

FIRST_ALERT_LOAD_END = datetime(2025, 3, 7, tzinfo=UTC)
TRAINING_END = datetime(2025, 3, 8, tzinfo=UTC)
LAST_DAY = datetime(2025, 3, 9, tzinfo=UTC)
EVENTS_END = datetime(2025, 3, 10, tzinfo=UTC)
MESSAGES_END = datetime(2025, 3, 10, 6, tzinfo=UTC)
