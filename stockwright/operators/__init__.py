"""DataFrame -> DataFrame operators; each is a declarative Spark plan fragment."""
