"""Streaming jobs that update tables and scripts, tolerating late and out-of-order data."""
