"""Operators that clean, deduplicate, filter and tokenise text corpora for language models."""
