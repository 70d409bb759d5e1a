"""DataFrame operators: parse with fault flags, keyed distinct, upsert and fold, as-of lookups, graphs."""
