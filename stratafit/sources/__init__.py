"""Readers for rating tables, rating text files and dense matrices."""
