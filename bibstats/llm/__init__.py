"""Operators that clean, judge, deduplicate and pack text corpora for language-model training."""
