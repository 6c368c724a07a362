"""Operators for preparing language-model training data.

Token counts, source mixing, repeated-passage removal, n-gram language-model
scores, exact vector search, chat formatting, near-duplicate groups, benchmark
decontamination, quality scores and compressed token files.  Each module holds
one operator; ``queries`` applies them to the tables of a folder.
"""
