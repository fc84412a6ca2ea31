"""Operators that turn raw text into training data for language models.

Each module holds one operator: a function from DataFrames to a DataFrame
whose heavy work is partitioned and shuffled by Spark. ``queries`` applies
them to the tables of a folder.
"""
