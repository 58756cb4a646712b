"""Fast estimates from sketches or samples, for when a full reconciliation would take too long."""
