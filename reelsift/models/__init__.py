"""Fitted models. Each is an immutable collection of DataFrames with methods to query them."""
