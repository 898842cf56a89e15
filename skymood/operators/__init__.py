"""DataFrame operators: filters, landing, the weather join, feed and corpus statistics, maps, metrics."""
