"""Preparing text for language-model training: cleaning, deduplication, mixing, tokens and more.

Nothing else in the library imports this package.
"""
