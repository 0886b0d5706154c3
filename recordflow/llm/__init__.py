"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. A *word* is a run of
characters other than ASCII whitespace, and null text is treated as empty. Texts are never truncated. No other part of
recordflow depends on this package.
"""
