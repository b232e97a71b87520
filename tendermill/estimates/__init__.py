"""Approximations and statistical estimates: sketches, sampling, effect estimation and prediction."""
