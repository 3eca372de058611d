"""Merge and denormalize clinical terminology releases with Spark.

A release is an international base edition plus a national extension, each
shipped as tab-separated snapshot files.  ``termweave`` loads their sixteen
snapshot slots, decodes and validates them, lets the extension override the
base edition, selects the concepts in scope and publishes concept ids,
multilingual terms, definitions and relations as tables.
"""
