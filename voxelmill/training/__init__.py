"""Synchronous data-parallel training of multiple concurrent runs."""
