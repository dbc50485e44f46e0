"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Scoring operators ignore any
other columns, and filtering operators pass them through unchanged.
"""
