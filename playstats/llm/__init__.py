"""Corpus preparation for language model training: filtering, deduplication, tokenization and archiving.

This subpackage is optional. It uses the library's shared helpers, and nothing else in the library depends on it.

All operators follow the same conventions. Texts are never truncated, and null is treated as empty. Duplicate
rows are counted separately. Empty input produces an empty result with the usual schema. Columns that an
operator does not reference have no effect on it, regardless of their names.
"""
