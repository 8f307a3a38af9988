"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from a documents DataFrame to a result DataFrame, with
the id and text columns named by arguments. ``jobs`` applies them to the tables of a folder.
``textblocks`` and ``shards`` hold what several operators share: hashing of words and windows in
Arrow batches, and the exchange of sorted key arrays between text chunks and key shards.
"""
