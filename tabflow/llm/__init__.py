"""Operators for preparing language-model training data: filtering, duplicate
removal, source mixing, packing, scoring and search over large document tables."""
