"""Preparing text for language-model training.

Each module holds one operator over a table of documents (or vectors);
``jobs`` applies them to the tables of a data folder with production settings.
"""
