"""Structured Streaming jobs: traffic ODS, traffic mart, device hub and current launches."""
