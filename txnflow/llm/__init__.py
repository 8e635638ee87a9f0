"""Operators and a pipeline that prepare text corpora for model training."""
