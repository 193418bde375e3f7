"""DataFrame-to-DataFrame steps of the refresh and of the reports built on it."""
