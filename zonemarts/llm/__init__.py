"""Training corpus preparation: extraction, filtering, deduplication, mixing and tokenization.

Every operator processes texts of any length without truncation and returns an empty result for
empty input. Each operator's docstring describes how it handles nulls, ties, duplicate rows and
extra columns.
"""
