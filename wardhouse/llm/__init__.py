"""Text corpus preprocessing for language model training.

Every operator takes ``documents``: a DataFrame with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as an empty string, and long text is never truncated.
- Null or duplicate ``doc_id`` values are passed through. Each input row gets its own result,
  including duplicate rows.
- Other columns are ignored, regardless of their names and values.
- Empty input returns an empty DataFrame with the usual output schema.

Nothing else in the library imports this package.
"""
