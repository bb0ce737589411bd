"""LLM training data preparation: filtering, near-duplicate detection, tokenization and search.

Nothing else in the library depends on this package.
"""
