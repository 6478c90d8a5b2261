"""Models trained on audits and renders to predict what rule-based detection misses."""
