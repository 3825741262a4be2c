"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless otherwise noted:

* Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
* Each text is processed in full, so it must fit in task memory. A whole partition does not have to.
* Null and duplicate ids pass through like any other id, and empty input produces empty output.
* Extra columns never affect the result. Any with the same name as an output column is overwritten.
"""
