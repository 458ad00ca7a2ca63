"""Operators that turn a web-scale text corpus into training data for language models.

Unless it says otherwise, an operator takes documents with the columns `doc_id` (an integer) and
`text`, and treats odd input like this:

- A null text is an empty text. Texts are processed whole, however long.
- A row without an id is processed like any other and comes after all rows with one.
- Rows that share an id but not a text are different documents.
- Other columns pass through, whatever their names. One that is named like a column of the result is
  replaced by it.
- An empty table gives an empty result with the usual columns.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Words, lines and windows are compared by 64-bit fingerprints.
"""
