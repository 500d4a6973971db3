"""Readers and writers: tables, raw text lines, CSV and LIBSVM files."""
