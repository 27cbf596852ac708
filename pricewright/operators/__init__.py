"""DataFrame transformations: cleaning, return matching, history features, lookups and price search."""
