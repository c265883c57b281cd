"""The incremental (Structured Streaming) variant of the batch job."""
