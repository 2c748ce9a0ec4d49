"""Reusable relational operators: size-checked joins and data-quality checks."""

__all__ = [
]
