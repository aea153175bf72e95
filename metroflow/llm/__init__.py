"""Operators that prepare text for language-model training: identification, deduplication, scoring, mixing, encoding."""
