"""Brute-force reference implementations of the queries in plain Python. They favour clarity over
speed and share no logic with the library: they build full trees with the standard library's HTML
parser and traverse them with nested loops."""
