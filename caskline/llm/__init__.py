"""Operators that turn a text corpus into training data.

They take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

* null text is treated as an empty string, and text of any length is processed without truncation;
* null or duplicate ``doc_id`` values are preserved, and every input row gets its own result;
* extra columns are ignored regardless of name, or passed through by operators that return documents;
* empty input produces an empty result with the same output schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""
