"""Intermediate pipeline stages exposed as DataFrames, for debugging restore plans and paths."""
