"""Default timestamps for jobs called from Python.

The library never reads the system clock, so every run is reproducible.
The CLI always requires these timestamps explicitly.
"""

from datetime import datetime

COLLECTED_AT = datetime(2024, 1, 31)
NEXT_CYCLE_AT = datetime(2024, 1, 31, 12)
RECOVERY_TARGET = datetime(2024, 1, 29, 12)
TRAINING_CUT = datetime(2024, 1, 28)
