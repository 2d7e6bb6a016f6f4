"""The three marts (users, zones, friends) and the job that refreshes them together."""
