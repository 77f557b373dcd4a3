"""Operators that prepare text collections for language-model training.

Each module holds one operator; ``queries`` applies them to the tables of a
data folder.
"""
