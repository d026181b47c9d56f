"""Operators that prepare a text corpus for training a language model.

They take a DataFrame with an integer ``doc_id`` and a string ``text`` (web pages: ``url`` and
``html``). Unless documented otherwise, every operator follows these rules:

- Each input row produces one output row, so empty input gives empty output and duplicate rows
  are preserved.
- Other columns are passed through. A column with the same name as a result column is overwritten.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- IDs may be duplicated or null: rows are identified by the composite key of ID and text.
"""
