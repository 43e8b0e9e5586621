"""Text preprocessing operators for language model training.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, all operators follow these rules:

- Each input row produces one output row, and empty input produces empty output.
- Other columns pass through. An input column with the same name as an output column is overwritten.
- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Text is processed in full, without truncation.
- ``doc_id`` may be null or duplicated. Each row is evaluated on its own text.

Nothing else in the library depends on this package.
"""
