"""Operators that prepare text, vector and web-page tables as training data for language models."""
