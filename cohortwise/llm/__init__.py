"""Operators that prepare text and vectors for training language models.

Each module holds one operator and works on any DataFrame with an id and a text
(or vector) column; `jobs` applies them to whole tables with production settings.
"""
