"""Parsing, validation, profiling and comparison of raw quote service responses."""
