"""Text corpus preparation for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and read no other
columns unless documented. Extra columns never affect the result, regardless of their names. ``queries`` applies each
operator to the tables in a source directory. Nothing else in the library depends on this package.
"""
