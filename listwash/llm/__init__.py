"""Operators that turn raw web text into training data for language models.

Each module holds one operator with its own general interface; :mod:`listwash.llm.jobs`
applies them to the tables of a data folder.
"""
