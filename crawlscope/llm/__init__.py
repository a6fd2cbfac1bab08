"""Preparing text corpora for language-model training: filters, duplicate removal, scoring and mixing."""
