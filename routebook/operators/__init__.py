"""DataFrame operators: reports, ledgers, rules and checks."""
