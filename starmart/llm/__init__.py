"""Operators that prepare training text for language models.

Every operator takes DataFrames and returns DataFrames, works on whole texts
and covers every row.  The functions named after a report (``score_documents``,
``pack_documents``, ...) read the ``documents`` or ``pages`` table of a source
folder and return one digest row per document, page, piece or link.
"""
