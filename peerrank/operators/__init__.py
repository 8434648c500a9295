"""DataFrame operators: peer features, encoders, profiles, scores, metrics, splits."""
