"""DataFrame operators: keys, pairing, content, rules, schema alignment, estimates and probes."""
