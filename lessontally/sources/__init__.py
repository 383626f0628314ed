"""Readers for Parquet tables, SQL databases, landing directories and published report files."""
