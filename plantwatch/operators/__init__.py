"""DataFrame -> DataFrame operators: quality, registries, conforming, health, anomalies."""
