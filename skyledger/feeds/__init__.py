"""Decoding and validation of the three JSON feeds, for both batch and streaming DataFrames."""
