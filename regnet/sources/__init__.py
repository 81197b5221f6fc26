"""Readers: the Parquet tables of a study folder and the text formats of earlier runs."""

from regnet.sources.tables import Tables, read_table

__all__ = [
    "Tables",
    "read_table",
]
