"""Activity reports by zone, locality, grid cell and time zone."""
