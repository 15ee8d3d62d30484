"""Text preprocessing for LLMs: filtering, deduplication, tokenization, packing and search.

Unless documented otherwise, operators accept any DataFrame with an integer ``doc_id`` column and a
``text`` column, and handle edge cases as follows:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- A null ``doc_id`` is preserved and sorts last where order matters.
- Rows with the same id and text are one document, and each row gets that document's result.
  Different texts with the same id are separate documents.
- Other columns are never read, regardless of their names. Reports omit them. Functions that
  return documents pass them through, and update ``n_chars`` when they modify the text.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
