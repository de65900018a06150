"""Operators that prepare a text corpus for training language models.

Operators take documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, each
returns every input row once with its output columns added, overwriting columns of the same name.
"""
