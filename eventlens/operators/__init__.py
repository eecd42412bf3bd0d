"""DataFrame-to-DataFrame operators built from native expressions."""
