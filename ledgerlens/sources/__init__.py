"""Readers and writers: Parquet tables, report files, the fetch job and the table store."""
