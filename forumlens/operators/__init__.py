"""DataFrame-to-DataFrame operators over the typed site tables."""
