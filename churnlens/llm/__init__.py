"""Operators for preparing text corpora for language-model training.

Each module holds one operator over plain DataFrames; ``jobs`` applies them to
whole tables of a folder.
"""
