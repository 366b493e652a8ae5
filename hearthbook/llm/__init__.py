"""Operators that turn a text corpus into training data for language models.

Cleaning    ``substring_dedup``, ``near_dedup``, ``language_id``, ``toxicity``, ``pii``
Search      ``permutation_index`` (approximate), ``maxscore`` (exact)
Assembly    ``mixing``, ``packing``, ``token_store``

Text operators take a DataFrame with ``doc_id`` (an integer) and ``text``; vector operators take one
with ``vec_id``. ``queries`` applies each to a directory of input tables. Nothing else in the library
imports this package.
"""
