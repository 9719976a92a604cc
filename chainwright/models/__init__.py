"""Models trained on the backup history: durations, failure risk and backup regimes."""
