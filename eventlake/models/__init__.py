"""Models trained on curated events. Each is trained only on data from before its cutoff date."""
