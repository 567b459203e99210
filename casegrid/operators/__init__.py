"""DataFrame-to-DataFrame operators: reshaping, alignment, series, growth, quality, revisions, fits."""
