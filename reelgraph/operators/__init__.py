"""DataFrame operators: catalog, analytics, sampling, text features,
recommenders, user state and evaluation."""
