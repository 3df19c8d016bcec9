"""Column builders: dates, Python-literal messages, CSV records, old-consumer rules, labels."""
