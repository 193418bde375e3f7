"""Operators that prepare text, pages, vectors and chats for training language models.

Every module holds one operator on DataFrames; ``queries`` applies each of them to the
tables of a data folder and reduces its output to ids, sizes and digests.
"""
