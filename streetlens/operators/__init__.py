"""Data operators: lazy DataFrame-in, DataFrame-out functions."""
