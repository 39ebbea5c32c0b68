"""Machine learning models, trained and scored with Spark MLlib."""
