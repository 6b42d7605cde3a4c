"""DataFrame -> DataFrame operators over raw and typed offers."""
