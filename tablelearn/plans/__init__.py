"""End-to-end jobs.

Each job takes ``(spark, source_dir)`` and, where it writes files,
an optional ``out_dir`` (by default a fresh folder under the session's
checkpoint folder).  It reads the named tables of ``source_dir`` and returns
its result as a DataFrame.
"""
