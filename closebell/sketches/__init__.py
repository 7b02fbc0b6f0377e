"""Approximate queries with known error bounds, using bounded-size sketches."""
