"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents or pages, and next to it
the report that runs the operator over a folder of landed tables.
"""
