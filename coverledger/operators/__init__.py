"""Shared DataFrame operators designed to handle skewed keys."""
