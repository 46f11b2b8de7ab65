"""Prepare a text corpus for training language models: filter, deduplicate, tokenise and pack it.

Nothing else in the library imports this subpackage. ``README.md`` in this folder describes the operators.
"""
