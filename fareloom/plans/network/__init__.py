"""Analyses of the routes between locations and of the network they form."""
