"""Composed jobs: the period run and one job per register query."""
