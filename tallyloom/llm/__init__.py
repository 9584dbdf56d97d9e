"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with a long ``doc_id`` and a string ``text``. Null
text is treated as an empty string, and text is never truncated on read. Empty input produces empty
output. Extra columns never affect an operator, regardless of their names: it either passes them
through or drops them, and overwrites only the output columns listed in its docstring.

Nothing else in the library depends on this package.
"""
