"""DataFrame transformations for cleaning, station time series, dimensions and facts, plus shared utilities."""
