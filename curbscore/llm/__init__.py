"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator specifies
otherwise, words are delimited by ASCII whitespace. Nothing else in the library depends on this
package.
"""
