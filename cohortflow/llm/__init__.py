"""Preparation of text corpora for language-model training.

Provides DataFrame transformations for scoring, deduplication, decontamination, tokenization,
archiving, vector search and conversation repair. Nothing else in the library depends on
this package.
"""
