"""Typed access to the tables the engine reads."""
