"""Readers of the delivered inputs and register cells, and register writers."""
