"""Preprocessing, training, scoring and evaluation for binary text classifiers."""
