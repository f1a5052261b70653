"""Preparing text for language-model training: operators on documents and web pages.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies
them with production settings to the tables of a data folder.
"""
