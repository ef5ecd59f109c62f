"""Preparation of text for training language models, as Spark jobs over tables of documents.

Each module holds one operator with a general interface and the job that applies it to a
whole landed table. Nothing outside this package depends on it.
"""
