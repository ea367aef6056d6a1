"""DataFrame operators: quarantine, rules, access lines, lookups, sessions."""
