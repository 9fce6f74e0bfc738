"""Operators for preparing text corpora for language model training.

All operators follow these conventions:

- Documents have ``doc_id`` and ``text`` columns. Null text is treated as an empty string.
- Each row is a separate document, even if its ``doc_id`` is null or duplicated.
- Operators that add columns overwrite existing columns of the same name and pass the rest through.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are staged in the shared scratch folder, so results survive executor loss.
"""
