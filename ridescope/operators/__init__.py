"""DataFrame-to-DataFrame operators: cleaning, geocoding, filters and aggregations."""
