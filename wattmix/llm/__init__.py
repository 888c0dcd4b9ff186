"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless stated otherwise:

- null text is treated as empty, and long text is never truncated;
- each row is a separate document, even if it is a duplicate or has a null ID;
- other columns pass through, but output columns overwrite input columns of the same name;
- empty input returns an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so jobs tolerate executor loss.
"""
