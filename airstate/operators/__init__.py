"""DataFrame to DataFrame operators over bronze and silver rows."""
