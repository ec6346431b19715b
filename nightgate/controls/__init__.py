"""Data quality controls. Each produces one result per batch, and the gate combines them into a pass/fail outcome."""
