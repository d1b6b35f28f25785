"""Sale-event stream: per-file watermark routing, first-wins de-duplication,
15-minute sales windows, and the Structured Streaming job that applies them
file by file."""
