"""Incremental processing: refresh of the star schema, stream ingest and change feeds."""
