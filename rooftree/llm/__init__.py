"""Operators that turn raw pages and documents into training data for language models.

Inputs are DataFrames with `doc_id` and `text`, or with `html`. Text is never truncated: very long texts are processed
like any other, so worker memory scales with the longest one. Each operator documents how it handles nulls,
duplicate rows, empty tables and extra columns.
"""
