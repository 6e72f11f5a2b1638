"""Operators that prepare text for language-model training.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a folder.
"""
