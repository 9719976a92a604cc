"""Fleet backup monitoring: activity, durations, failures and storage."""
