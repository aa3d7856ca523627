"""Layer plans: Bronze history, Silver cleansing, Gold star schema, reports and analytics."""
