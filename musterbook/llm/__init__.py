"""Text corpus preparation for language-model training: scanning, filtering, deduplication, mixing and packing.

Operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- every row is a separate document, including duplicate rows and rows with a null ``doc_id``;
- empty input produces an empty DataFrame with the usual output schema;
- other columns are ignored regardless of name, and operators that return documents pass them through unchanged.

Nothing else in the library imports this package.
"""
