"""Cleaning jobs, analyses, reports and batch jobs built from DataFrames."""
