"""Machine learning models, fitted on Spark and scored with native column expressions."""
