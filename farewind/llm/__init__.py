"""Operators that prepare a text corpus for language model training.

All operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as empty, and long texts are never truncated.
- Every row is a separate document, even if its ``doc_id`` is null or the entire row is duplicated.
- Other columns are ignored, regardless of their names. Reports omit them; filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor recomputes at most one step.
"""
