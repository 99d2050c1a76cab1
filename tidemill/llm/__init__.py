"""Prepare text corpora and embeddings for language model training. See this package's ``README.md`` for a guide.

All operators take and return DataFrames and follow these conventions:

- An output column replaces any input column of the same name. All other columns pass through, regardless of name.
- Each row is a separate record. Where order matters, rows are ordered by ID, nulls last, with ties broken
  deterministically. A repeated row is therefore treated as a later duplicate.
- Texts are processed in full regardless of length, and empty input produces empty output.
"""
