"""DataFrame operators: preparation, metrics, model stages, the request protocol and the registry."""
