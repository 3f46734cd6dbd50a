"""The session, the shared folder and file-system access."""
