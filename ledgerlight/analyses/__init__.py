"""Banking analyses implemented as DataFrame transformations.

Inputs are raw source tables. Unless an analysis states otherwise, duplicate records are counted
once and string comparisons are exact.
"""
