"""Operators that prepare text corpora for training language models, each run as Spark jobs."""
