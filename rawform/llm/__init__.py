"""Operators that clean, score, link and pack large text collections for model training.

Each module holds one operator over plain DataFrames; ``jobs`` runs each of them with
production settings over a folder of landed tables.
"""
