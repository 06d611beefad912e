"""Preparation of text corpora for language-model training: filters, near duplicates, mixing, formats."""
