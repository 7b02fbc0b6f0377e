"""An insert-only data vault of exchanges, symbols, listings and quote versions."""
