"""DataFrame → DataFrame operators over readings, rollups and frames."""
