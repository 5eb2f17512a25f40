"""Column expressions shared by the operators."""

from linkrec.functions.random import hash_index, uniform
from linkrec.functions.titles import clean_title, is_valid_title, stripped_title, title_key

__all__ = ["clean_title", "is_valid_title", "stripped_title", "title_key", "uniform", "hash_index"]
