"""What jobs need from the cluster: a session, shared folders and side-by-side actions."""
