"""Operators that prepare a corpus of text, web pages and embeddings for training language models.

The rest of closebell does not depend on this package. See ``README.md`` in this directory for an
overview.
"""
