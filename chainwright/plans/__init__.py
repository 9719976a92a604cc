"""Restore plans: the ordered backups and statements needed to restore each database."""
