"""DataFrame-to-DataFrame operators over panels, logs and models."""
