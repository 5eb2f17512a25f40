"""Incremental jobs: revision and link streams, and a mergeable editor-history store."""
