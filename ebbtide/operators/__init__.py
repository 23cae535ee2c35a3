"""DataFrame -> DataFrame operators: events, features, messages, reports and risk."""
