"""DataFrame-to-DataFrame steps: capture, enrichment, identity, metrics and breakdowns."""
