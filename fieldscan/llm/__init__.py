"""Operators that prepare web text for language-model training: filters, deduplication, redaction, mixing."""
