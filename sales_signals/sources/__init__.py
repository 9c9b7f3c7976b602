"""Readers and writers for the sales, post and lexicon tables."""
