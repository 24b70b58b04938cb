"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators that
return the corpus preserve all other columns, overwriting only those whose names collide with an
output column. Every operator returns an empty result for empty input. The rest of the library does
not depend on this package.
"""
