"""Column expressions and small per-row helpers: the line rules and text
normalisation."""
