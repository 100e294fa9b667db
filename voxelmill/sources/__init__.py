"""Readers and writers for input tables, dataset directories, case files and output stores."""
