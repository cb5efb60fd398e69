"""Preparing text for language-model training: filters, deduplication,
extraction, tokenisation and layout of large document collections.

Every operator takes and returns Spark DataFrames, works on whole texts and
treats a null text as an empty one unless its docstring says otherwise.
"""
