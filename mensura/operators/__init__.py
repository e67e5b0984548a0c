"""DataFrame operators: reshaping, star loading, reporting, audits and the feed."""
