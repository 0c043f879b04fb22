"""Used-car listing price analytics on Apache Spark: cleaning, features, an elastic-net price model, publishing and browsing."""
