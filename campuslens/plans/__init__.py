"""Named jobs: each takes a session and a folder of campus tables and returns a DataFrame."""
