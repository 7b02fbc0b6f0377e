"""Market analytics on the current quotes: returns, bars, breadth, trends and co-movement."""
