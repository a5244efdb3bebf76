"""Text preprocessing for language model training: filtering, deduplication, scoring and tokenization.

All operators take a DataFrame with ``doc_id`` and ``text`` and follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD. Text is never truncated.
- A null ``doc_id`` is preserved. When selecting the smallest id, nulls sort last.
- Each input row produces one output row. Rows with the same id but different text are distinct documents.
  Rows with the same id and text get the same result, and deduplication steps keep one of them.
- Other columns are ignored, regardless of name. Filtering steps pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
