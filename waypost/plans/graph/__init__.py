"""Analyses of the user messaging graph."""
