"""Preparation of language-model training data, as Spark jobs over text tables.

Each module holds one operator with its own documented interface; ``jobs``
applies them to stored tables. Nothing outside this subpackage imports it.
"""
