"""Readers: landing folders of gzipped JSON lines, the Parquet raw zone, and retail JSON folders."""
