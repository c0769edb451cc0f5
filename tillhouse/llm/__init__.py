"""Operators that prepare text corpora and embeddings for training language models.

The warehouse does not depend on this package. Document operators read the ``doc_id`` and ``text`` columns;
embedding operators read ``vec_id`` and ``embedding``.
"""
