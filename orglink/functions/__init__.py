"""Column-level building blocks: null tokens, text normalization, scores."""
