"""Readers and writers for input tables, delimited files, published tables and scratch storage."""
