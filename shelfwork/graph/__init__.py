"""Analyses of the similar-product graph and the category hierarchy."""
