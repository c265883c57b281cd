"""DataFrame-to-DataFrame building blocks: cleaning, enrichment, overlay, summaries and checks."""
