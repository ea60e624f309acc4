"""Pipeline stages that persist their results and reuse them after a restart."""
