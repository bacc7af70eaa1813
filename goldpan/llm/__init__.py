"""Text corpus preprocessing for language model training. See ``README.md`` in this directory for the guide.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` and follows this contract:

- Null text is treated as empty. Texts are processed whole, regardless of length: a task handles about 4 MB of text per
  batch, or a single longer text, and needs tens of bytes of memory per input byte.
- Ids may be null or duplicated. Every input row produces its own output row, and identical rows get identical results.
- An empty input produces an empty result with the usual schema.
- Extra columns, whatever their names, are ignored by reporting operators and preserved by those that filter or rewrite.
"""
