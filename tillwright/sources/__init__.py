"""Lossless readers for JSON Lines, CSV and Parquet that preserve input order."""
