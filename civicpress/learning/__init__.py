"""Models and heuristics that infer missing source data, each evaluated on held-out rows."""
