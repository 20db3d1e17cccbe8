"""The departure-delay classifier: features, labels, split, encoding, fit, scoring and evaluation."""
