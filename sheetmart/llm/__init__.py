"""Operators that turn a crawled corpus into training data.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a data folder.  All operators share these rules:

* A null text counts as an empty one, and no text is cut short.
* Rows that repeat an id are one document read several times: operators that
  look at one text score each row, operators that compare or mix documents
  decide once per id and text.
* An empty table gives an empty result with the same columns.
* Further columns of the input are neither read nor changed.
"""
