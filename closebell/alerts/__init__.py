"""Alerts on the quote history: subscriber rules, price moves and technical signals."""
