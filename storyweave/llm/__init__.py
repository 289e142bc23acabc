"""Operators that turn a document collection into training data for language models.

Documents have an integer `doc_id` and a `text`. Unless otherwise documented:

- Every row is treated as a document, including duplicate rows and rows with a null doc_id.
- Null text is treated as an empty string, and long texts are never truncated.
- Empty input produces empty output with the usual schema.
- Extra columns may have any name. A column added by an operator overwrites one of the same name.

Operators may evaluate their input multiple times, so it must be deterministic. Nothing else in the
library imports this package.
"""
