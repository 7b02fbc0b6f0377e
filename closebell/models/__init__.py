"""Models trained on the quote history.

Each model is trained on Spark and stored as a small table, so it is versioned like any other data.
Inference reads that table and uses plain column expressions.
"""
