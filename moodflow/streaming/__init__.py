"""Structured Streaming jobs: scoring, publishing, version upserts, review lines and
hourly label counts, each restartable from its checkpoint."""
