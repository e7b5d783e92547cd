"""DataFrame -> DataFrame operators over feeds, indicators, rules, traffic and events."""
