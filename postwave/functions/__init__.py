"""Column functions shared by every job: ids, landing paths, times and text."""
