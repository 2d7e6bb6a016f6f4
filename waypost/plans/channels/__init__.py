"""Reports on channels and their audiences."""
