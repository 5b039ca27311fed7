"""Preparation of text corpora for language-model training.

Each module holds one operation over Spark DataFrames; ``queries`` applies
them with production settings to the tables of a folder.  Helpers shared by
several operations are in ``words`` (vectorised word hashing), ``bpe``
(tokenizer files), ``storage`` (intermediate tables) and ``components``
(connected components).
"""
