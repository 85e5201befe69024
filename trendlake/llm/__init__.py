"""Text preprocessing for LLM training: scoring, deduplication, cleaning and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Unless documented otherwise:

- null text is treated as empty, and long text is never truncated;
- ids may be null or duplicated, and each input row produces one output row;
- empty input produces an empty result with the usual schema;
- other columns are never read. They pass through unchanged, unless an output column with the same
  name overwrites them.
"""
