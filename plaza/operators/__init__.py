"""Reusable DataFrame operators: graph building blocks, ranking, iterations."""
