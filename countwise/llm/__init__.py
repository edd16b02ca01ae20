"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames; :mod:`countwise.llm.queries`
applies them to whole tables under a root folder.
"""
