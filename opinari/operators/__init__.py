"""DataFrame operators: cleaning, aggregates, risk, market, retrieval, mining."""
