"""The three warehouse layers (bronze, silver, gold) and the pipeline that builds them in order."""
