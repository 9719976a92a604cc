"""Script output paths, step installation and validation for the fleet's scheduled jobs."""
