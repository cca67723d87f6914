"""Incremental maintenance from a stream of export batches."""
