"""Operators that turn a text corpus into training data: filtering, deduplication, tokenization, packing and search.

Operators take a DataFrame with `doc_id` and `text` columns and, unless documented otherwise, follow these rules:

- An operator reads only the columns it requires, so extra columns never collide with its internal ones.
- Null text is treated as an empty string. Texts are never truncated.
- Rows with a null `doc_id` are dropped.
- IDs are expected to be unique. Rows with duplicate IDs still produce one result each.
- Empty input produces an empty result with the usual schema.
"""
