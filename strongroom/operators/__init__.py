"""DataFrame-to-DataFrame jobs of the pipeline."""
