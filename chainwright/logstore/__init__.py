"""Load, merge and purge the stored fleet log, and keep restore plans in sync with it."""
