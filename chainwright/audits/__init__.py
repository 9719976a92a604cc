"""Audits that check whether the current restore plans would succeed."""
