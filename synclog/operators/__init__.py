"""DataFrame-to-DataFrame operators over the catalog, journal, registries and blob stores."""
