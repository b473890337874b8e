"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames: filtering, language and quality
scores, near and exact duplicate removal, tokenisation, packing and vector
search. ``jobs`` applies them to a folder of landed tables.
"""
