"""DataFrame operators: parsing, keyed and running counts, geolocation, quality, sketches."""
