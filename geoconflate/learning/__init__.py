"""Models trained on curated aliases and on users' street selections."""
