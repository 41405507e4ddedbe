"""DataFrame-to-DataFrame operators: payloads, reshape, enrichment and the model."""
