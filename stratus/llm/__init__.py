"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface;
:mod:`stratus.llm.queries` applies them to a folder of tables.
"""
