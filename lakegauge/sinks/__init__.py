"""Output writers. They never overwrite or delete data: writing to an existing path is an error."""
