"""Reports on user proximity and on filtering, ranking and evaluating friend suggestions."""
