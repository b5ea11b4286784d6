"""Readers that turn tables, documents, text files and archives into DataFrames."""
