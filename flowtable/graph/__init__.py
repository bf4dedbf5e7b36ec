"""Directed property graphs backed by vertex and edge DataFrames, with algorithms such as PageRank."""
