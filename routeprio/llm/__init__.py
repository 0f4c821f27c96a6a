"""Operators that turn crawled text into training data, each a function on DataFrames."""
