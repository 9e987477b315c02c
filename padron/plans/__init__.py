"""The census, survey and income jobs."""
