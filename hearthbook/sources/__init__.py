"""Readers and writers for input tables, bank and spreadsheet CSV files, and the warehouse."""
