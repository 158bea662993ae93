"""Operators that turn raw documents, web pages and embeddings into language-model training data.

Nothing else in the library imports this subpackage. See ``README.md`` in this directory for usage.
"""
