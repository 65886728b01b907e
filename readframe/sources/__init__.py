"""Readers and writers at the edges of the pipeline.

Inputs arrive either as tables of lines or records (Parquet) or as text
files; both become typed DataFrames with declared schemas.
"""
