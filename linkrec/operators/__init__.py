"""Operators: functions from typed DataFrames to DataFrames, composed by ``linkrec.plans``."""
