"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general DataFrame interface; ``jobs``
applies them to the tables of a data folder with production settings.
"""
