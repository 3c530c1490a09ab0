"""Jobs over the feed tables: each takes a session and a tables folder and returns a DataFrame."""
