"""Preparation of text corpora for training language models, as Spark jobs.

Each module is one operator; `jobs` applies them to stored tables.
"""
