"""DataFrame-to-DataFrame operators over offer tables."""
