"""DataFrame operators: features, retrieval, ranking, evaluation, drift, reports and rules."""
