"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators read only their documented columns, so extra columns have no effect, regardless of their names.
NULL text is treated as an empty string, texts are never truncated, and empty input produces empty output.
Operators that reference documents by id first handle NULL and duplicate ids with ``documents.ensure_unique_ids``.
"""
