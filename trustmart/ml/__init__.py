"""Machine learning models. Each is trained only on data available as of its cutoff date."""
