"""DataFrame transformations and the metrics built from them, one module per subject."""
