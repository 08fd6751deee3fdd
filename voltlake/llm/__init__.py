"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Null IDs are preserved, and duplicate input rows produce duplicate results.
- Empty input produces an empty result with the usual output schema.
- Extra columns may have any name and contain nulls. A column with the same name as an output column is overwritten.
"""
