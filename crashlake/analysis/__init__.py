"""Road-safety analyses of the raw records: crash timing, locations, causes and road users."""
