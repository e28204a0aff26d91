"""Operators for preparing training corpora: filtering, deduplication,
personal data, tokenisation, packing and vector search over whole tables."""
