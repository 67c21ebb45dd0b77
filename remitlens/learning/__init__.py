"""Machine learning models trained on historical claims, for patterns that the rules cannot express.

Each model is trained on claims before a cutoff date and scores those on or after it. Training data is first
aggregated into weighted distinct examples. No model is randomized, so results are reproducible up to rounding.
"""
