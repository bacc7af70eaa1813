"""Operators: functions and models that transform DataFrames."""
