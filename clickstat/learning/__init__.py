"""Logistic model training. Spark aggregates losses and gradients; only weights are collected."""
