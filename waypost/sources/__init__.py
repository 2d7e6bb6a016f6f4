"""Readers for the input data. All schemas are declared explicitly rather than inferred."""
