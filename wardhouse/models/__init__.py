"""The star schema: three dimensions, two facts and four reporting marts."""
