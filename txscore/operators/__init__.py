"""DataFrame-to-DataFrame steps of the fraud workflow."""
