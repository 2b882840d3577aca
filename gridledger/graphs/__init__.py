"""Iterative graph algorithms over games and team renames."""
