"""DataFrame -> DataFrame operators over all companies and months at once."""
