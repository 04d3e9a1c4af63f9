"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; the ready-to-run jobs over a
corpus folder are in :mod:`tyrelens.llm.jobs`.
"""
