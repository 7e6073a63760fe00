"""Operators for preparing text corpora: quality, duplicates, personal data, tokens, packing and chat."""
