"""User mobility reports: zone-to-zone travel from messages, and point-to-point movement by device timestamp."""
