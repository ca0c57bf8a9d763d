"""Operators that prepare text corpora: filtering, de-duplication, redaction, tokens and packing."""
