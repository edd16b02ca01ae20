"""The submission feed: batch audits and Structured Streaming merges into
epoch-versioned tables."""
