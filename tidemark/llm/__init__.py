"""Operators for preparing text corpora: quality, duplicates, leaks, mixing,
secrets, page text, archives and token files. Nothing else in the library
imports this subpackage."""
