"""Preparation of text corpora for training language models.

Each module holds one operator that takes DataFrames and returns one, and
a job function of (spark, data folder) that applies it to the landed tables.
"""
