"""DataFrame transformations.

`joins`, `ordering`, `pruning`, `intervals`, `series` and `graphs` are general-purpose operators that handle key skew.
Each of the other modules implements the domain logic for one part of a study.
"""
