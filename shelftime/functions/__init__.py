"""Column expressions: casts, masks, arithmetic, text cleaning and probabilities."""
