"""Operators that prepare text corpora for training language models.

A *documents* table has an integer `doc_id`, a string `text` and any other columns. Unless documented
otherwise, an operator returns every input row with its output columns added, and follows these rules:

- Null text is treated as empty. Texts are never truncated.
- Rows with the same id and text get the same results. Null ids sort last.
- An output column overwrites an input column of the same name. No other column names are reserved.
"""
