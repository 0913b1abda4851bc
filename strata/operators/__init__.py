"""Reusable DataFrame operators: cleaning, ranking, distributions, graphs, text."""
