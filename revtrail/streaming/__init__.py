"""Streaming jobs that incrementally update stored tables as extract files arrive.

Each job ingests the files that have arrived since its last run with the same ``output``, stops, and returns its
stored table. Rows may be duplicated or arrive arbitrarily late, which rules out watermarks. State is therefore
stored in Parquet tables rather than executor memory, and each batch is applied exactly once.
"""
