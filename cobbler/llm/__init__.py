"""Operators for preparing language-model training data: cleaning, searching,
scoring and packing documents, pages and embeddings at corpus scale.

Nothing else in the library depends on this package. ``queries`` applies each
operator to a folder of tables.
"""
