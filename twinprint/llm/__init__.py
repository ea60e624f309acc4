"""Text corpus preparation for language model training: scoring, filtering, packing, archiving.

Operators take DataFrames of documents with a ``text`` column and, where rows need an identifier, a
``doc_id`` column. Null text is treated as empty. Operators that add columns overwrite any input
column of the same name and pass all other columns through.
"""
