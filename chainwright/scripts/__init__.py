"""Standby restore scripts: generation, publishing, freshness checks and retention."""
