"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions of DataFrames; ``queries`` applies
every operator to the tables of one data folder.  Conventions shared by all of
them: a NULL text counts as an empty one, repeated rows are separate rows, an
empty table gives an empty result, and input columns an operator does not name
are ignored, so their names cannot clash with what it returns.
"""
