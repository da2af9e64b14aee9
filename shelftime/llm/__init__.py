"""Operators that prepare a text corpus for training language models.

A *document table* has an integer ``doc_id`` and a ``text``. Every operator reads whole texts, treats
null text as empty, and ignores other columns regardless of name. An empty table produces an empty
result. README.md in this directory lists the operators.
"""
