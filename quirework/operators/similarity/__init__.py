"""Cosine similarity between sparse term vectors.

Use ``single`` to search for one book, ``nearest`` for many, ``threshold`` for similar pairs,
``histogram`` for their distribution and ``approximate`` for corpora too large for exact search.
These join materialized ``vectors`` on their terms, via ``postings`` or ``prefixes``, and prune
terms that cannot affect the result. If the join would produce too many rows, they fall back to
tiled multiplication of materialized ``blocks``. ``all_pairs`` returns every pair, so it always
computes the full matrix product.
"""
