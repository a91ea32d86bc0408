"""Fleet emissions analytics over clean and transformed trips."""
