"""DataFrame -> DataFrame operators: typing, staging, vault loaders, marts, checks, launches."""
