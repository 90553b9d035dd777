"""Operators that prepare text corpora for LLM training. See this package's README.md."""
