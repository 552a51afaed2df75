"""Operators that prepare large text corpora for language-model training.

Each module holds one operator on DataFrames; :mod:`featloom.llm.queries`
applies them to the ``documents``, ``pages`` and ``embeddings`` tables.
"""
