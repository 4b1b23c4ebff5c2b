"""Operators that prepare a text corpus for training a language model.

Expected columns are ``doc_id``, ``text``, ``lang`` and ``source`` for documents,
``page_id``, ``url`` and ``html`` for pages, and ``vec_id`` and ``embedding`` for vectors. Columns
added by an operator overwrite input columns of the same name. Column names that begin with an
underscore are reserved for internal use.
"""
