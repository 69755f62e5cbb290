"""Business reports over sales, products, stores and dates."""
