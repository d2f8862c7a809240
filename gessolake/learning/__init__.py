"""Models that impute missing catalogue values and profile museums.

The number of artists and museums grows with the catalogue, so their model parameters are stored in
tables and applied with joins. Models of that size are never loaded into a single process.
"""
