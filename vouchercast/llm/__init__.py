"""Corpus preparation for language model training: cleaning, deduplication, mixing and packing.

Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as an empty string, and long texts are never truncated.
- A document is keyed by ``doc_id`` and text together. Rows with the same key get the same result.
  A null ``doc_id`` is a valid ID and sorts last.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored. If an operator passes them through, its output columns overwrite any with the same name.
"""
