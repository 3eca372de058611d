"""Composite jobs: prepare, denormalize, publish, extract and subset batches."""
