"""Readers for all incoming data: CSV files, uploads and Parquet inputs."""
