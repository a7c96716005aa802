"""Batch jobs that chain operators, store their results and report on them."""
