"""Streaming jobs that update tables incrementally as source files arrive.

Each job monitors ``<source>/<table>.parquet/``, processes the files added since its last run, and returns
its output table. Input contains duplicate rows and can arrive years late, so there is no watermark:
nothing is dropped, and state is kept per key rather than per row.
"""
