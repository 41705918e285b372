"""Operators that turn a raw corpus into training data for language models.

Every operator takes DataFrames with the columns ``doc_id`` and ``text`` (pages: ``page_id``, ``url``
and ``html``), processes text of any length without truncation, and treats null text as empty. Empty
input produces empty output. Extra columns may have any name: reports ignore them and filters pass them
through. Nothing else in the library imports this package.
"""
