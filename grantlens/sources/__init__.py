"""Readers and writers: raw extracts, clean-table exchange files, result files."""

from grantlens.sources.raw import read_extract, read_extracts

__all__ = ["read_extract", "read_extracts"]
