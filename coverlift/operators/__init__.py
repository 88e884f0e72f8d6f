"""DataFrame-to-DataFrame transformations that neither read sources nor write output tables."""
