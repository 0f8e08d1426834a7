"""Extractors for each type of catalogue page, and the operators that apply them."""
