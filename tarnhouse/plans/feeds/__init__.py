"""The customer, order and status feeds: validation, change data capture (CDC), gold tables, history and the run log."""
