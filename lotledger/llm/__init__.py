"""LLM training data preparation: filtering, mixing, packing, indexing and storage.

The rest of the library does not depend on this package.
"""
